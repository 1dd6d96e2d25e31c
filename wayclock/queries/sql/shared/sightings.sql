-- uses: valid_detections
SELECT mac_id, service_date, node_id, time_us, slot, max(dwell_us) AS dwell_us
FROM valid_detections
WHERE mac_id IS NOT NULL
GROUP BY ALL
