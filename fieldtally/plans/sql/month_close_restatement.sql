-- uses: tenant_config_load, valid_tests, form_members
WITH months AS (
    SELECT start, start + INTERVAL 1 MONTH AS next_start
    FROM generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) AS m(start)
), readings AS (
    SELECT start, false AS is_final, next_start - INTERVAL 1 DAY AS last_moment, next_start AS deadline
    FROM months
    UNION ALL
    SELECT start, true, next_start - INTERVAL 1 MICROSECOND, TIMESTAMP 'infinity' FROM months
), visits AS (
    SELECT tenant_id, start, is_final, emp_id, doctor_id, doctor_name, o_id,
           count(DISTINCT camp_day) AS camps, count(DISTINCT test_id) AS tests
    FROM valid_tests JOIN readings ON camp_ts BETWEEN start AND last_moment
    WHERE emp_id IS NOT NULL AND (synced_ts IS NULL OR synced_ts < deadline)
    GROUP BY ALL
), bookings AS (
    SELECT f.tenant_id, start, is_final, o_id, sum(rx_count) AS rx_count, sum(strips) AS strips
    FROM live_forms f JOIN form_members m USING (form_no)
    JOIN tenant_config_load t ON t.tenant_id = f.tenant_id AND t.product_key = m.product
    JOIN readings ON camp_ts BETWEEN start AND last_moment
    WHERE synced_ts IS NULL OR synced_ts < deadline
    GROUP BY ALL
), metrics AS (
    SELECT tenant_id, start, is_final, emp_id, camps, tests, sum(rx_count) AS rx_count, sum(strips) AS strips
    FROM visits
    JOIN tenant_config_load USING (tenant_id)
    LEFT JOIN bookings USING (tenant_id, start, is_final, o_id)
    WHERE is_registered
    GROUP BY tenant_id, start, is_final, emp_id, doctor_id, doctor_name, camps, tests,
             CASE WHEN product_key IS NULL THEN o_id END
)
SELECT tenant_id, start::DATE AS report_month, emp_id,
       coalesce(sum(camps) FILTER (NOT is_final), 0)::BIGINT AS reported_camps,
       coalesce(sum(camps) FILTER (is_final), 0)::BIGINT AS final_camps,
       coalesce(sum(tests) FILTER (NOT is_final), 0)::BIGINT AS reported_tests,
       coalesce(sum(tests) FILTER (is_final), 0)::BIGINT AS final_tests,
       coalesce(sum(rx_count) FILTER (NOT is_final), 0)::BIGINT AS reported_rx,
       coalesce(sum(rx_count) FILTER (is_final), 0)::BIGINT AS final_rx,
       coalesce(sum(strips) FILTER (NOT is_final), 0)::BIGINT AS reported_strips,
       coalesce(sum(strips) FILTER (is_final), 0)::BIGINT AS final_strips
FROM metrics
GROUP BY tenant_id, start, emp_id
HAVING reported_camps <> final_camps OR reported_tests <> final_tests
    OR reported_rx <> final_rx OR reported_strips <> final_strips
