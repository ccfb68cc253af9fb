-- uses: clean_roster, document_employees
WITH stored AS (SELECT * EXCLUDE (region_list, extra) FROM clean_roster)
SELECT d.*, CASE WHEN s.emp_id IS NULL THEN 'inserted' WHEN d IS DISTINCT FROM s THEN 'updated'
                 ELSE 'kept' END AS last_action
FROM document_employees d LEFT JOIN stored s ON s.tenant_id = d.tenant_id AND s.emp_id = d.emp_id
UNION ALL
SELECT *, 'kept'
FROM stored
WHERE tenant_id NOT IN (SELECT tenant_id FROM tenant_documents WHERE all_readable)
