-- uses: clean_roster, document_employees
WITH stored AS (
    FROM clean_roster WHERE tenant_id IN (SELECT tenant_id FROM tenant_documents WHERE all_readable)
), compared AS (
    SELECT tenant_id, emp_id,
           unnest(['mr_name', 'mr_designation', 'abm_name', 'rbm_name', 'sm_name', 'state', 'city',
                   'hq']) AS change_kind,
           unnest([s.mr_name, s.mr_designation, s.abm_name, s.rbm_name, s.sm_name, s.state, s.city,
                   s.hq]) AS old_value,
           unnest([d.mr_name, d.mr_designation, d.abm_name, d.rbm_name, d.sm_name, d.state, d.city,
                   d.hq]) AS new_value
    FROM stored s JOIN document_employees d USING (tenant_id, emp_id)
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT tenant_id, emp_id, 'joined', NULL, NULL
FROM document_employees ANTI JOIN stored USING (tenant_id, emp_id)
UNION ALL
SELECT tenant_id, emp_id, 'left', NULL, NULL
FROM stored ANTI JOIN document_employees USING (tenant_id, emp_id)
