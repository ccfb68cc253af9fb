-- uses: hierarchy_nodes
SELECT *, false AS is_synthetic, 4 AS rep_quota FROM hierarchy_nodes
