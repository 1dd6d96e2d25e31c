-- uses: link_traversals
SELECT corridor, direction, link_no, service_date, slot, from_node, to_node, count(*) AS n_pairs,
       count(DISTINCT mac_id) AS n_devices, sum(travel_us)::DOUBLE / count(*) / 3.6e9 AS mean_h
FROM link_traversals
GROUP BY ALL
