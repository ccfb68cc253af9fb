-- is: all_waterfalls, hierarchy_nodes=month_end_nodes
