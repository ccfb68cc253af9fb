-- uses: latest_entries
WITH found AS (
    SELECT tenant_id, count(object_path) AS documents,
           CASE bool_and(all_readable) WHEN true THEN 'ok' WHEN false THEN 'unreadable'
                                       ELSE 'missing' END AS status
    FROM tenant_config LEFT JOIN tenant_documents USING (tenant_id)
    GROUP BY tenant_id
)
SELECT tenant_id, status, documents,
       IF(status = 'ok', count(emp_id), NULL) AS entries,
       IF(status = 'ok', count(emp_id) FILTER (appearances > 1), NULL) AS repeated_ids,
       IF(status = 'ok', count(emp_id) FILTER (mr_name = 'Training'), NULL) AS training_entries,
       IF(status = 'ok', count(emp_id) FILTER (
           (mr_name || mr_designation || abm_name || rbm_name || sm_name || state || city || hq) IS NULL
       ), NULL) AS incomplete_entries
FROM found LEFT JOIN latest_entries USING (tenant_id)
GROUP BY tenant_id, status, documents
