SELECT * FROM corridor_nodes
