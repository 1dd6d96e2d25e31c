-- uses: valid_detections
WITH marked AS (
    SELECT *, (time_us <= lag(time_us) OVER spot + 120000000) IS NOT TRUE AS starts
    FROM valid_detections WHERE mac_id IS NOT NULL
    WINDOW spot AS (PARTITION BY mac_id, node_id, service_date ORDER BY time_us)
)
SELECT mac_id, node_id, service_date, min(time_us) AS start_us, max(time_us + greatest(dwell_us, 0)) AS end_us,
       count(*) AS n_detections
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY mac_id, node_id, service_date ORDER BY time_us) AS visit
    FROM marked
)
GROUP BY mac_id, node_id, service_date, visit
