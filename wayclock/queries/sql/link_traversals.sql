-- uses: edge_pairs, route_links
SELECT corridor, direction, link_no, edge_pairs.* FROM route_links JOIN edge_pairs USING (from_node, to_node)
