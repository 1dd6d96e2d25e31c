-- uses: link_traversals, edge_norms
SELECT corridor, direction, link_no, hour_of_day, n_pairs, mean_h, sorted[(50 * n_pairs + 99) // 100] AS p50_us,
       sorted[(85 * n_pairs + 99) // 100] AS p85_us, sorted[(95 * n_pairs + 99) // 100] AS p95_us, free_flow_us,
       CASE WHEN free_flow_us > 0 THEN p95_us / free_flow_us END AS planning_index
FROM (
    SELECT corridor, direction, link_no, free_flow_us,
           (greatest(up_time_us, 0) // 3600000000)::INTEGER AS hour_of_day, count(*) AS n_pairs,
           avg(travel_us) / 3.6e9 AS mean_h, list_sort(list(travel_us)) AS sorted
    FROM link_traversals JOIN edge_norms USING (from_node, to_node)
    GROUP BY ALL
)
