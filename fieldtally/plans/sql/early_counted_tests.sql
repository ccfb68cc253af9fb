-- uses: valid_tests
-- Takes the place of `counted_tests` in a run on the tenth of the month.
SELECT *
FROM valid_tests
WHERE camp_ts BETWEEN TIMESTAMP '2025-06-01' AND TIMESTAMP '2025-06-10'
  AND (synced_ts IS NULL OR synced_ts < TIMESTAMP '2025-06-10')
  AND tenant_id IN (SELECT tenant_id FROM tenant_config)
  AND tenant_id IN (SELECT tenant_id FROM registry)
