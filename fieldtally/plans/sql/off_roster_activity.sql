-- uses: employee_totals, clean_roster
SELECT t.tenant_id, t.emp_id, IF(r.emp_id IS NULL, 'unknown_id', 'training') AS reason,
       total_camps, total_tests,
       IF(r.emp_id IS NULL, (
           SELECT min(c.emp_id) FROM clean_roster c
           WHERE c.tenant_id = t.tenant_id
             AND ltrim(lower(trim(c.emp_id, ' ')), '0') = ltrim(lower(trim(t.emp_id, ' ')), '0')
       ), NULL) AS suggested_emp_id
FROM employee_totals t LEFT JOIN roster r ON r.tenant_id = t.tenant_id AND r.emp_id = t.emp_id
WHERE r.emp_id IS NULL OR r.mr_name = 'Training'
