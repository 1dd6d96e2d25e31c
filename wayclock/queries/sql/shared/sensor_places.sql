SELECT node_id, radians(avg(longitude)) AS east, radians(avg(latitude)) AS north
FROM corridor_nodes
WHERE isfinite(longitude) AND isfinite(latitude)
GROUP BY node_id
