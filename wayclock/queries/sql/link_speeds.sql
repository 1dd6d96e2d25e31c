-- uses: link_traversals, sensor_places
SELECT *, length_km / mean_h AS speed_kmh
FROM (
    SELECT corridor, direction, link_no, service_date, count(*) AS n_pairs,
           2 * 6371 * asin(sqrt(
               pow(sin((b.north - a.north) / 2), 2)
               + cos(a.north) * cos(b.north) * pow(sin((b.east - a.east) / 2), 2)
           )) AS length_km,
           avg(travel_us) / 3.6e9 AS mean_h
    FROM link_traversals
    LEFT JOIN sensor_places a ON a.node_id = from_node
    LEFT JOIN sensor_places b ON b.node_id = to_node
    WHERE travel_us > 0
    GROUP BY ALL
)
