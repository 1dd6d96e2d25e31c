-- uses: load_corridor_files
SELECT * FROM corridor_nodes WHERE corridor NOT IN (SELECT corridor FROM load_corridor_files)
UNION ALL
SELECT * FROM load_corridor_files
