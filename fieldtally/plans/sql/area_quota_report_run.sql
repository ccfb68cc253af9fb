-- uses: document_waterfalls
SELECT * EXCLUDE (policy, abm_name)
FROM document_waterfalls SEMI JOIN tenant_config USING (tenant_id, policy)
WHERE policy = 'per_area'
