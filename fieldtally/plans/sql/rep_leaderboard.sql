-- uses: repaired_hierarchy, employee_totals
SELECT tenant_id, emp_id, name, sm_name, rbm_name, total_camps, total_tests,
       rank() OVER (PARTITION BY tenant_id, sm_name, rbm_name
                    ORDER BY total_camps DESC, total_tests DESC)::INTEGER AS place
FROM repaired_hierarchy JOIN employee_totals USING (tenant_id, emp_id)
WHERE designation = 'mr'
QUALIFY place <= 3
