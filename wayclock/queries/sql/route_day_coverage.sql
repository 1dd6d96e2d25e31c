-- uses: route_stops, dated_detections, valid_detections
SELECT corridor, direction, service_date,
       CASE WHEN service_date NOT IN (SELECT service_date FROM dated_detections) THEN 'no_data'
            WHEN len(silent_nodes) > 0 THEN 'silent_node' ELSE 'ok' END AS status,
       n_sensors, silent_nodes
FROM (
    SELECT corridor, direction, service_date, n_sensors,
           coalesce(list(node_id ORDER BY stop_no) FILTER (heard IS NULL), []) AS silent_nodes
    FROM (SELECT *, DATE '2017-01-01' + unnest(range(396))::INTEGER AS service_date FROM route_stops)
    LEFT JOIN (SELECT DISTINCT node_id, service_date, true AS heard FROM valid_detections)
        USING (node_id, service_date)
    GROUP BY ALL
)
