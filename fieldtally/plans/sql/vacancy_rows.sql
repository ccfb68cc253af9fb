-- uses: totalled_nodes, orphan_reps
WITH posts AS (
    SELECT tenant_id, sm_name, rbm_name, 'abm' AS designation, 'Vacant (' || rbm_name || ')' AS label,
           sum(total_camps) AS camps, sum(expected_camps) AS quota
    FROM totalled_nodes SEMI JOIN orphan_reps USING (tenant_id, emp_id)
    GROUP BY ALL
    UNION ALL
    SELECT tenant_id, sm_name, rbm_name, 'rbm', rbm_name,
           sum(IF(designation = 'abm', total_camps, 0)), sum(IF(designation = 'abm', expected_camps, 0))
    FROM totalled_nodes
    WHERE starts_with(rbm_name, 'Vacant (')
    GROUP BY ALL
)
SELECT tenant_id, sm_name, rbm_name, designation, label AS name, label AS abm_name,
       camps::BIGINT AS total_camps, quota::BIGINT AS expected_camps,
       IF(quota = 0, 0, round_even(camps / quota * 100, 0))::BIGINT AS execution_percent
FROM posts
