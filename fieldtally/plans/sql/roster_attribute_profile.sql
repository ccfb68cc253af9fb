-- uses: latest_entries
WITH staff AS (
    SELECT *, count(*) OVER (PARTITION BY tenant_id) AS head_count
    FROM latest_entries
    WHERE mr_name IS DISTINCT FROM 'Training'
)
SELECT tenant_id, attribute,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS employees, count(*) / max(head_count) AS share
FROM staff JOIN entry_attributes USING (object_path, position)
GROUP BY ALL
