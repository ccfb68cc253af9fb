-- uses: tenant_documents, entry_columns
SELECT tenant_id, e.*, count(*) OVER (PARTITION BY tenant_id, emp_id) AS appearances
FROM tenant_documents JOIN entry_columns e USING (object_path)
WHERE all_readable
QUALIFY row_number() OVER (PARTITION BY tenant_id, emp_id ORDER BY object_path DESC, position DESC) = 1
