-- uses: hierarchy_nodes, camps
SELECT tenant_id, emp_id, name, abm_name, rbm_name, sm_name, max(camp_day) AS last_camp_day,
       (DATE '2025-06-24' - max(camp_day))::INTEGER AS days_idle
FROM hierarchy_nodes
LEFT JOIN (FROM camps WHERE camp_day < DATE '2025-06-01') USING (tenant_id, emp_id)
WHERE designation = 'mr' AND own_camps = 0
GROUP BY ALL
