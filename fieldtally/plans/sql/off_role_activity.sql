-- uses: employees, employee_totals
SELECT tenant_id, emp_id, mr_name, mr_designation, hq,
       total_tests AS overall_total_tests, total_camps AS overall_total_camps
FROM employees JOIN employee_totals USING (tenant_id, emp_id) JOIN tenant_config USING (tenant_id)
WHERE lower(mr_designation) IS DISTINCT FROM CASE policy WHEN 'area_worker' THEN 'abm' ELSE 'mr' END
  AND (total_tests > 0 OR total_camps > 0)
