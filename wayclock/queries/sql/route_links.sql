-- uses: route_stops
SELECT corridor, direction, a.stop_no AS link_no, a.node_id AS from_node, b.node_id AS to_node,
       a.node_id || '_' || b.node_id AS link_name
FROM route_stops a JOIN route_stops b USING (corridor, direction)
WHERE b.stop_no = a.stop_no + 1
