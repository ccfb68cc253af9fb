-- is: manager_rollup, totalled_nodes=cascaded_nodes
