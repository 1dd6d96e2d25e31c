-- uses: edge_pairs, edge_norms
SELECT from_node, to_node, service_date, slot, usual_us, count(*) AS n_pairs, avg(travel_us) / 3.6e9 AS mean_h
FROM edge_pairs JOIN edge_norms USING (from_node, to_node)
GROUP BY from_node, to_node, service_date, slot, usual_us
HAVING 2 * sum(travel_us) > 3 * usual_us::HUGEINT * count(*)
