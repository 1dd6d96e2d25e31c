-- uses: valid_detections
SELECT node_id, service_date, slot, count(*) AS n_detections, count(DISTINCT mac_id) AS n_devices,
       max(dwell_us) AS max_dwell_us
FROM (SELECT DISTINCT * FROM valid_detections)
GROUP BY ALL
