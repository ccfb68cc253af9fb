-- uses: tenant_config, registry, roster_files, user_tests, rx, own_waterfalls, roster_document_validation
-- Each run of a tenant is a tenant of its own, which is reported in full from that run's inputs.
WITH inputs AS (
    SELECT tenant_id, to_json([object_path[4:], body]) AS item
    FROM tenant_documents JOIN roster_files USING (object_path)
    UNION ALL SELECT tenant_id, to_json(struct_update(t, tenant_id := '')) FROM counted_tests t
    UNION ALL
    SELECT tenant_id, to_json(struct_update(r, tenant_id := ''))
    FROM rx r SEMI JOIN registry USING (tenant_id)
    WHERE is_deleted = 0 AND camp_ts BETWEEN TIMESTAMP '2025-06-01' AND TIMESTAMP '2025-06-24'
), readable AS (
    SELECT unnest(v.tenant_id),
           (SELECT list(item ORDER BY item) FROM inputs i WHERE i.tenant_id = v.tenant_id) AS items,
           (SELECT count(*) FROM own_waterfalls w WHERE w.tenant_id = v.tenant_id) AS waterfall_rows,
           sum(doc_total_camps) AS camps, sum(total_tests) AS tests, sum(total_rx) AS prescribed
    FROM roster_document_validation v
    LEFT JOIN (FROM doctor_metrics SEMI JOIN employees USING (tenant_id, emp_id)) USING (tenant_id)
    WHERE status = 'ok'
    GROUP BY v.tenant_id
), builds AS (
    SELECT * RENAME (run_no AS built_in)
    FROM readable
    QUALIFY items IS DISTINCT FROM lag(items) OVER (PARTITION BY tenant_id ORDER BY run_no)
)
SELECT run_no, r.tenant_id,
       CASE WHEN status <> 'ok' THEN 'failed' WHEN built_in = run_no THEN 'built' ELSE 'kept' END AS action,
       built_in, coalesce(waterfall_rows, 0) AS waterfall_rows, coalesce(camps, 0)::BIGINT AS camps,
       coalesce(tests, 0)::BIGINT AS tests, coalesce(prescribed, 0)::BIGINT AS rx
FROM (SELECT unnest(tenant_id), status FROM roster_document_validation) r
ASOF LEFT JOIN builds b ON r.tenant_id = b.tenant_id AND run_no >= built_in
