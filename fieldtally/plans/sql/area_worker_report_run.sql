-- uses: document_waterfalls
SELECT * EXCLUDE (policy)
FROM document_waterfalls SEMI JOIN tenant_config USING (tenant_id, policy)
WHERE policy = 'area_worker'
