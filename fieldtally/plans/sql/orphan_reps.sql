-- uses: repaired_hierarchy
SELECT tenant_id, emp_id, name, abm_name, rbm_name, sm_name,
       CASE WHEN abm_repaired THEN 'relabelled'
            WHEN starts_with(abm_name, 'Vacant (') THEN 'declared_vacant'
            WHEN abm_name = '' THEN 'no_name'
            ELSE 'no_manager' END AS reason
FROM repaired_hierarchy r
WHERE designation = 'mr' AND (
    starts_with(abm_name, 'Vacant (') OR NOT EXISTS (
        SELECT 1 FROM repaired_hierarchy a
        WHERE a.designation = 'abm' AND a.tenant_id = r.tenant_id AND a.sm_name = r.sm_name
          AND a.rbm_name = r.rbm_name AND a.abm_name = r.abm_name))
