WITH cleaned AS (
    SELECT tenant_id, tenant_name,
           trim(trim(regexp_replace(roster_path, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ''''), '"')
               AS roster_path,
           nullif(regexp_replace(product_key, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS product_key,
           CASE WHEN policy IN ('per_rep_reconciled', 'per_area', 'area_worker') THEN policy
                ELSE 'per_rep' END AS policy
    FROM tenant_config
)
SELECT *,
       CAST(CASE WHEN policy IN ('per_rep', 'area_worker') THEN 4 ELSE 2 END AS BIGINT) AS quota,
       tenant_id IN (SELECT tenant_id FROM registry) AS is_registered
FROM cleaned
