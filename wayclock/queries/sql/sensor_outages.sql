-- uses: valid_detections, route_stops
WITH heard AS (SELECT DISTINCT node_id, service_date, 1 AS is_heard FROM valid_detections),
sensor_days AS (
    SELECT *, count(is_heard) OVER (PARTITION BY node_id ORDER BY service_date) AS run
    FROM (
        SELECT node_id, count(*)::INTEGER AS n_routes,
               unnest((SELECT list(DISTINCT service_date) FROM heard)) AS service_date
        FROM route_stops GROUP BY node_id
    )
    LEFT JOIN heard USING (node_id, service_date)
)
SELECT node_id, min(service_date) AS first_date, max(service_date) AS last_date, count(*)::INTEGER AS n_days,
       n_routes, max(service_date) = (SELECT max(service_date) FROM heard) AS is_open
FROM sensor_days
WHERE is_heard IS NULL
GROUP BY node_id, n_routes, run
