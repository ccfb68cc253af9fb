-- uses: rbm_summary, off_role_activity
SELECT tenant_id, policy,
       (SELECT count(*) FROM employees x WHERE x.tenant_id = t.tenant_id) AS employees,
       (SELECT count(*) FROM doctor_metrics x WHERE x.tenant_id = t.tenant_id) AS metric_rows,
       (SELECT count(*) FROM own_waterfalls x WHERE x.tenant_id = t.tenant_id) AS waterfall_rows,
       (SELECT count(*) FROM rbm_summary x WHERE x.tenant_id = t.tenant_id) AS rbm_rows,
       (SELECT count(*) FROM off_role_activity x WHERE x.tenant_id = t.tenant_id) AS off_role_rows,
       (SELECT count(DISTINCT rbm_name) FROM own_waterfalls x
        WHERE x.tenant_id = t.tenant_id AND designation <> 'sm') AS sections
FROM tenant_config_load t SEMI JOIN employees USING (tenant_id)
