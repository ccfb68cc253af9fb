-- uses: vacancy_rows
SELECT tenant_id, emp_id, name, abm_name, rbm_name, sm_name, state, city, designation, hq,
       total_camps, expected_camps, is_synthetic,
       EXISTS (SELECT 1 FROM orphan_reps o WHERE o.tenant_id = n.tenant_id AND o.emp_id = n.emp_id)
           AS is_unassigned
FROM totalled_nodes n
QUALIFY CASE designation
    WHEN 'mr' THEN true
    WHEN 'abm' THEN NOT starts_with(abm_name, 'Vacant (') AND emp_id = min(emp_id) OVER (
        PARTITION BY tenant_id, designation, sm_name, rbm_name, abm_name)
    WHEN 'rbm' THEN NOT starts_with(rbm_name, 'Vacant (') AND emp_id = min(emp_id) OVER (
        PARTITION BY tenant_id, designation, sm_name, rbm_name)
    ELSE emp_id = min(emp_id) OVER (PARTITION BY tenant_id, designation, sm_name)
END
UNION ALL
SELECT tenant_id, '', name, abm_name, rbm_name, sm_name, '', '', designation, '',
       total_camps, expected_camps, true, true
FROM vacancy_rows
