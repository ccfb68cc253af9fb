-- uses: early_section_rows, document_section_rows, tenant_documents
WITH standing AS (
    SELECT *, DATE '2025-06-24' AS as_of FROM document_section_rows
    UNION ALL
    SELECT *, DATE '2025-06-10' FROM early_section_rows
    WHERE tenant_id NOT IN (SELECT tenant_id FROM tenant_documents WHERE all_readable)
)
SELECT tenant_id, section_no, as_of, section_label, count(*) AS row_count,
       sum(IF(designation = 'mr', total_camps, 0))::BIGINT AS rep_camps
FROM standing
GROUP BY ALL
