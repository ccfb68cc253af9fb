-- uses: hierarchy_nodes
SELECT tenant_id, designation, name, count(*) AS holders,
       CASE designation WHEN 'abm' THEN count(DISTINCT (sm_name, rbm_name))
                        WHEN 'rbm' THEN count(DISTINCT sm_name) ELSE 1 END AS branches,
       list(emp_id ORDER BY emp_id) AS emp_ids
FROM hierarchy_nodes
WHERE designation <> 'mr' AND name <> ''
GROUP BY tenant_id, designation, name
HAVING count(*) > 1
