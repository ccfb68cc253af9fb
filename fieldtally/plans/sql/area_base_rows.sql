-- is: shown_rows, totalled_nodes=cascaded_nodes
