-- uses: valid_detections
WITH times AS (
    SELECT DISTINCT node_id, service_date, unnest([time_us, 21600000000, 75600000000]) AS from_us
    FROM valid_detections WHERE node_id IN (SELECT node_id FROM corridor_nodes)
)
SELECT *, lead(from_us) OVER (PARTITION BY node_id, service_date ORDER BY from_us) AS to_us
FROM times
WHERE from_us BETWEEN 21600000000 AND 75600000000
QUALIFY to_us - from_us > 3600000000
