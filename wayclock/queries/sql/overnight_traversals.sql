-- uses: valid_detections, route_links
SELECT corridor, direction, link_no, service_date, count(*) AS n_pairs, count(DISTINCT mac_id) AS n_devices,
       avg(travel_us) / 3.6e9 AS mean_h
FROM (
    SELECT corridor, direction, link_no, up.service_date, up.mac_id,
           down.time_us + 86400000000 - up.time_us AS between_us, between_us + up.dwell_us AS travel_us
    FROM route_links
    JOIN valid_detections up ON up.node_id = from_node
    JOIN valid_detections down
      ON down.node_id = to_node AND down.mac_id = up.mac_id AND down.service_date = up.service_date + 1
)
WHERE between_us > 0 AND travel_us <= 3600000000
GROUP BY ALL
