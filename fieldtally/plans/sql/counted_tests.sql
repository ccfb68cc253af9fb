-- uses: valid_tests
SELECT *
FROM valid_tests
WHERE camp_ts BETWEEN TIMESTAMP '2025-06-01' AND TIMESTAMP '2025-06-24'
  AND tenant_id IN (SELECT tenant_id FROM tenant_config)
  AND tenant_id IN (SELECT tenant_id FROM registry)
