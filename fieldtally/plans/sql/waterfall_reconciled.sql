-- is: waterfall_per_rep, nodes=nodes_with_placeholder, waterfall_rows=retotalled_rows
