-- uses: totalled_nodes
SELECT tenant_id, emp_id, name, designation, abm_name, rbm_name, sm_name,
       total_camps, expected_camps,
       IF(expected_camps = 0, 0, round_even(total_camps / expected_camps * 100, 0))::BIGINT
           AS execution_percent
FROM totalled_nodes
