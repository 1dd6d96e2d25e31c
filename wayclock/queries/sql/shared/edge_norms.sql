-- uses: edge_pairs
SELECT from_node, to_node, list_sort(list(travel_us))[(count(*) + 9) // 10] AS free_flow_us,
       list_sort(list(travel_us))[(count(*) + 1) // 2] AS usual_us
FROM edge_pairs
GROUP BY ALL
