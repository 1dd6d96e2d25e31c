-- uses: edge_pairs, edge_norms
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY delay_us DESC, from_node, to_node))::INTEGER
           AS delay_rank,
       from_node, to_node, free_flow_us, n_pairs, delay_us
FROM (
    SELECT date_trunc('month', service_date)::DATE AS month_start, from_node, to_node, free_flow_us,
           count(*) AS n_pairs, sum(greatest(travel_us - free_flow_us, 0))::BIGINT AS delay_us
    FROM edge_pairs JOIN edge_norms USING (from_node, to_node)
    GROUP BY ALL
)
QUALIFY delay_rank <= 10
