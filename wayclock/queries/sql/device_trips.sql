-- uses: device_steps
SELECT mac_id, service_date, trip_no, min(time_us) AS start_us, max(time_us) AS end_us,
       first(node_id ORDER BY time_us, node_id) AS origin_node,
       last(node_id ORDER BY time_us, node_id) AS destination_node,
       list(node_id ORDER BY time_us, node_id) FILTER (came_from IS DISTINCT FROM node_id) AS node_path,
       sum(copies)::BIGINT AS n_detections
FROM (
    SELECT *, (count(*) FILTER (came_from IS NULL) OVER (
        PARTITION BY mac_id, service_date ORDER BY time_us, node_id
    ))::INTEGER AS trip_no
    FROM device_steps
)
GROUP BY mac_id, service_date, trip_no
