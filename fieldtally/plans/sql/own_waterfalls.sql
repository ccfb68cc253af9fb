-- uses: all_waterfalls, tenant_config_load
SELECT * FROM all_waterfalls SEMI JOIN tenant_config_load USING (tenant_id, policy)
