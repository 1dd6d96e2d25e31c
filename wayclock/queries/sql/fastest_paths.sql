-- uses: edge_pairs
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT date_trunc('month', service_date)::DATE AS month_start, from_node, to_node,
           list_sort(list(travel_us))[(count(*) + 1) // 2] AS cost
    FROM edge_pairs WHERE travel_us > 0 GROUP BY ALL
), best (month_start, origin_node, destination_node, travel_us, n_links)
USING KEY (month_start, origin_node, destination_node) AS (
    SELECT month_start, from_node, to_node, cost, 1 FROM edges
    UNION ALL
    SELECT way.month_start, way.origin_node, to_node, min(way.travel_us + cost), min(way.n_links) + 1
    FROM best way
    JOIN edges ON edges.month_start = way.month_start AND from_node = way.destination_node
    LEFT JOIN recurring.best known ON known.month_start = way.month_start
     AND known.origin_node = way.origin_node AND known.destination_node = to_node
    WHERE known.travel_us IS NULL OR way.travel_us + cost < known.travel_us
    GROUP BY way.month_start, way.origin_node, to_node
)
SELECT * FROM best WHERE origin_node <> destination_node
