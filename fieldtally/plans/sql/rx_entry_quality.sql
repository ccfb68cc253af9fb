-- uses: tenant_config_load, form_members
SELECT f.tenant_id,
       CASE WHEN coalesce(prescriptions, '') = '' THEN 'no_document'
            WHEN NOT is_object THEN 'malformed'
            WHEN m.product IS NULL THEN 'key_absent'
            WHEN entry IS NULL THEN 'not_text'
            WHEN NOT contains(entry, '|') THEN 'no_separator'
            WHEN rx_count IS NULL OR strips IS NULL THEN 'bad_number'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY f.tenant_id) AS share
FROM live_forms f
JOIN tenant_config_load t USING (tenant_id)
LEFT JOIN form_members m ON m.form_no = f.form_no AND m.product = t.product_key
WHERE product_key IS NOT NULL
GROUP BY f.tenant_id, verdict
