-- uses: valid_detections
SELECT *, CASE WHEN time_us <= lag(time_us) OVER track + 1800000000 THEN lag(node_id) OVER track END AS came_from
FROM (
    SELECT mac_id, service_date, time_us, node_id, count(*) AS copies
    FROM valid_detections WHERE mac_id IS NOT NULL GROUP BY ALL
)
WINDOW track AS (PARTITION BY mac_id, service_date ORDER BY time_us, node_id)
