-- uses: repaired_nodes
WITH reps AS (SELECT * FROM repaired_nodes WHERE designation = 'mr'),
teams AS (
    SELECT tenant_id, 'abm' AS designation, abm_name AS name,
           sum(own_camps) AS camps, sum(rep_quota) AS quota
    FROM reps GROUP BY ALL
    UNION ALL SELECT tenant_id, 'rbm', rbm_name, sum(own_camps), sum(rep_quota) FROM reps GROUP BY ALL
    UNION ALL SELECT tenant_id, 'sm', sm_name, sum(own_camps), sum(rep_quota) FROM reps GROUP BY ALL
)
SELECT n.*,
       IF(designation = 'mr', own_camps, coalesce(camps, 0))::BIGINT AS total_camps,
       IF(designation = 'mr', rep_quota, coalesce(quota, 0))::BIGINT AS expected_camps
FROM repaired_nodes n LEFT JOIN teams USING (tenant_id, designation, name)
