-- uses: valid_detections, route_links
SELECT from_node, to_node, up.service_date, up.mac_id, up.slot, up.time_us AS up_time_us,
       down.time_us AS down_time_us, up.dwell_us AS up_dwell_us,
       down.time_us - up.time_us + up.dwell_us AS travel_us
FROM (SELECT DISTINCT from_node, to_node FROM route_links)
JOIN valid_detections up ON up.node_id = from_node
JOIN valid_detections down
  ON down.node_id = to_node AND down.mac_id = up.mac_id AND down.service_date = up.service_date
WHERE down.time_us > up.time_us AND travel_us <= 3600000000
