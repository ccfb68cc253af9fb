-- uses: waterfall_rows
SELECT tenant_id,
       row_number() OVER (
           PARTITION BY tenant_id
           ORDER BY sm_name, designation = 'sm', rbm_name, designation = 'rbm', is_unassigned,
                    IF(is_unassigned, '', abm_name), designation = 'abm', emp_id
       ) AS row_order,
       emp_id, name, abm_name, rbm_name, sm_name, state, city, designation, hq,
       total_camps, expected_camps,
       IF(expected_camps = 0, 0, round_even(total_camps / expected_camps * 100, 0))::BIGINT
           AS execution_percent,
       is_synthetic
FROM waterfall_rows
