-- uses: congested_cells
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY service_date, slot, from_node, to_node) AS cell FROM congested_cells
), touches AS MATERIALIZED (
    SELECT a.cell, b.cell AS neighbour
    FROM (SELECT *, unnest([slot - 1, slot, slot + 1]) AS near FROM cells) a
    JOIN cells b ON b.service_date = a.service_date AND b.slot = a.near
    WHERE (a.from_node = b.from_node AND a.to_node = b.to_node)
       OR (a.to_node = b.from_node) <> (b.to_node = a.from_node)
), reach (cell, other) AS (
    SELECT cell, cell FROM cells
    UNION
    SELECT neighbour, other FROM reach JOIN touches USING (cell) WHERE other < neighbour
)
SELECT service_date, min(slot) AS start_slot, arg_min(from_node, cell) AS from_node,
       arg_min(to_node, cell) AS to_node, max(slot) AS end_slot, count(*) AS n_cells,
       count(DISTINCT (from_node, to_node))::INTEGER AS n_links
FROM cells JOIN (SELECT cell, min(other) AS jam FROM reach GROUP BY cell) USING (cell)
GROUP BY service_date, jam
