-- uses: device_steps
-- A score is proportional to the sum over walks of all lengths; after 250 steps less than 1e-17 is left.
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT came_from, node_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY came_from) AS share
    FROM device_steps WHERE came_from <> node_id GROUP BY came_from, node_id
), sensors AS (
    SELECT node_id, sum(n_in)::BIGINT AS n_in, sum(n_out)::BIGINT AS n_out
    FROM (SELECT node_id, n AS n_in, 0 AS n_out FROM moves UNION ALL SELECT came_from, 0, n FROM moves)
    GROUP BY node_id
), walks (step, node_id, mass) AS (
    SELECT 0, node_id, 1::DOUBLE FROM sensors
    UNION ALL
    SELECT step + 1, moves.node_id, sum(0.85 * mass * share)
    FROM walks JOIN moves ON came_from = walks.node_id WHERE step < 250 GROUP BY step, moves.node_id
)
SELECT node_id, n_in, n_out, sum(mass) / sum(sum(mass)) OVER () AS score
FROM sensors JOIN walks USING (node_id)
GROUP BY node_id, n_in, n_out
