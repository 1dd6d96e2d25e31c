-- uses: valid_detections, route_links, link_traversals
WITH ends AS (
    SELECT corridor, direction, link_no, service_date,
           count(DISTINCT mac_id) FILTER (node_id = from_node) AS n_upstream,
           count(DISTINCT mac_id) FILTER (node_id = to_node) AS n_downstream
    FROM (SELECT *, unnest([from_node, to_node]) AS node_id FROM route_links) JOIN valid_detections USING (node_id)
    WHERE mac_id IS NOT NULL GROUP BY ALL
), matched AS (
    SELECT corridor, direction, link_no, service_date, count(DISTINCT mac_id) AS devices, count(*) AS pairs
    FROM link_traversals GROUP BY ALL
)
SELECT ends.*, coalesce(devices, 0) AS n_matched, coalesce(pairs, 0) AS n_pairs,
       n_matched / nullif(n_upstream, 0) AS match_rate
FROM ends LEFT JOIN matched USING (corridor, direction, link_no, service_date)
