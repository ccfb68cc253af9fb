-- uses: counted_tests, tenant_config_load
WITH landed AS (
    SELECT 'user_tests' AS source_table, tenant_id, camp_day, o_id FROM counted_tests
    UNION ALL
    SELECT 'rx', tenant_id, CAST(camp_ts AS DATE), o_id
    FROM rx JOIN tenant_config_load USING (tenant_id)
    WHERE is_registered AND is_deleted = 0
      AND camp_ts BETWEEN TIMESTAMP '2025-06-01' AND TIMESTAMP '2025-06-24'
)
SELECT source_table, tenant_id, camp_day, count(*) AS row_count, count(DISTINCT o_id) AS bookings
FROM landed
GROUP BY ALL
