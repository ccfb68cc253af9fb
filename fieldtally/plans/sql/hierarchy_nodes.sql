-- uses: employees, employee_totals
SELECT tenant_id, emp_id, mr_name AS name,
       CASE WHEN lower(mr_designation) IN ('abm', 'rbm', 'sm') THEN lower(mr_designation)
            ELSE 'mr' END AS designation,
       abm_name, rbm_name, sm_name, state, city, hq,
       list_position(['mr', 'abm', 'rbm', 'sm'], designation) AS role_rank,
       coalesce(total_camps, 0) AS own_camps
FROM employees LEFT JOIN employee_totals USING (tenant_id, emp_id)
