-- is: waterfall_per_rep, nodes=monthly_nodes
