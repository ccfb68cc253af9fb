-- is: totalled_nodes, nodes=nodes_with_placeholder
