-- uses: own_waterfalls, reconciled_nodes
WITH candidates AS (
    FROM own_waterfalls WHERE policy IN ('per_rep', 'per_area')
    UNION ALL BY NAME
    SELECT *, 'per_rep_reconciled' AS policy FROM reconciled_nodes
    UNION ALL BY NAME
    SELECT r.*, n.state, n.city, n.hq, false AS is_synthetic, 'area_worker' AS policy
    FROM area_worker_rollup r JOIN hierarchy_nodes n USING (tenant_id, emp_id)
)
SELECT tenant_id,
       row_number() OVER (PARTITION BY tenant_id ORDER BY sm_name, rbm_name, emp_id) AS row_order,
       emp_id, name, abm_name, rbm_name, sm_name, state, city, designation, hq,
       total_camps, expected_camps,
       IF(expected_camps = 0, 0, round_even(total_camps / expected_camps * 100, 0))::BIGINT
           AS execution_percent,
       is_synthetic
FROM candidates SEMI JOIN tenant_config_load USING (tenant_id, policy)
WHERE designation = 'rbm'
