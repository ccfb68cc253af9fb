-- uses: tenant_config_load, form_members
SELECT f.tenant_id, o_id, camp_ts, entry, rx_count, strips
FROM live_forms f
JOIN tenant_config_load t USING (tenant_id)
LEFT JOIN form_members m ON m.form_no = f.form_no AND m.product = t.product_key
WHERE is_registered AND product_key IS NOT NULL
  AND camp_ts BETWEEN TIMESTAMP '2025-06-01' AND TIMESTAMP '2025-06-24'
