-- uses: corridors
SELECT corridor, direction, node_id,
       row_number() OVER (PARTITION BY corridor, direction ORDER BY place NULLS LAST, node_id)::INTEGER AS stop_no,
       count(*) OVER (PARTITION BY corridor, direction)::INTEGER AS n_sensors
FROM (
    SELECT corridor, 'left' AS direction, node_id, min(if(isnan(left_rank), NULL, left_rank)) AS place
    FROM corridors GROUP BY ALL
    UNION ALL
    SELECT corridor, 'right', node_id, min(if(isnan(right_rank), NULL, right_rank)) FROM corridors GROUP BY ALL
)
WHERE node_id IS NOT NULL AND (place IS NOT NULL OR corridor = 'M')
QUALIFY n_sensors > 1
