-- uses: updated_corridors
WITH versions AS (
    SELECT 'old' AS version, * FROM corridor_nodes UNION ALL SELECT 'new', * FROM updated_corridors
), ranked AS (
    SELECT version, corridor, direction, node_id, min(if(isnan(place), NULL, place)) AS place
    FROM (SELECT *, unnest(['left', 'right']) AS direction, unnest([left_rank, right_rank]) AS place FROM versions)
    WHERE node_id IS NOT NULL
    GROUP BY version, corridor, direction, node_id
), links AS (
    SELECT version, corridor, direction, node_id AS from_node, lead(node_id) OVER route AS to_node,
           (row_number() OVER route)::INTEGER AS link_no
    FROM ranked WHERE place IS NOT NULL OR corridor = 'M'
    WINDOW route AS (PARTITION BY version, corridor, direction ORDER BY place NULLS LAST, node_id)
)
SELECT corridor, direction, from_node, to_node, max(link_no) FILTER (version = 'old') AS old_link_no,
       max(link_no) FILTER (version = 'new') AS new_link_no,
       CASE WHEN old_link_no IS NULL THEN 'added' WHEN new_link_no IS NULL THEN 'removed'
            WHEN old_link_no <> new_link_no THEN 'moved' ELSE 'same' END AS status
FROM links WHERE to_node IS NOT NULL
GROUP BY corridor, direction, from_node, to_node
