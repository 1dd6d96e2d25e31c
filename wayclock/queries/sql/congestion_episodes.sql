-- uses: congested_cells, route_links
SELECT corridor, direction, link_no, service_date, min(slot) AS start_slot, max(slot) AS end_slot,
       sum(n_pairs)::BIGINT AS n_pairs, max(mean_h) AS peak_h, usual_us
FROM (
    SELECT *, slot - row_number() OVER (PARTITION BY from_node, to_node, service_date ORDER BY slot) AS run
    FROM congested_cells
)
JOIN route_links USING (from_node, to_node)
GROUP BY corridor, direction, link_no, service_date, usual_us, run
