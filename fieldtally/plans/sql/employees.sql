-- uses: clean_roster
SELECT * FROM clean_roster WHERE tenant_id IN (SELECT tenant_id FROM tenant_config)
