-- uses: hierarchy_nodes
SELECT tenant_id, emp_id, name, designation, abm_name, rbm_name, sm_name,
       CASE designation
           WHEN 'abm' THEN own_camps
           WHEN 'rbm' THEN sum(IF(designation = 'abm', own_camps, 0)) OVER region
           ELSE sum(IF(designation = 'abm', own_camps, 0)) OVER top
       END::BIGINT AS total_camps,
       CASE designation
           WHEN 'abm' THEN 4
           WHEN 'rbm' THEN sum(IF(designation = 'abm', 4, 0)) OVER region
           ELSE sum(IF(designation = 'abm', 4, 0)) OVER top
       END::BIGINT AS expected_camps,
       IF(expected_camps = 0, 0, round_even(total_camps / expected_camps * 100, 0))::BIGINT
           AS execution_percent
FROM hierarchy_nodes
WHERE designation <> 'mr'
WINDOW region AS (PARTITION BY tenant_id, rbm_name), top AS (PARTITION BY tenant_id, sm_name)
