SELECT tenant_id,
       CASE WHEN tenant_id NOT IN (SELECT tenant_id FROM tenant_config) THEN 'unconfigured'
            WHEN tenant_id NOT IN (SELECT tenant_id FROM registry) THEN 'unregistered'
            WHEN camp_ts IS NULL THEN 'no_date'
            WHEN camp_ts < TIMESTAMP '2025-06-01' THEN 'out_of_period'
            WHEN camp_ts >= TIMESTAMP '2025-06-25' THEN 'out_of_period'
            WHEN camp_ts > TIMESTAMP '2025-06-24' THEN 'last_day_cutoff'
            WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN is_deleted IS DISTINCT FROM 0 THEN 'deleted'
            ELSE 'counted' END AS outcome,
       count(*) AS row_count, count(DISTINCT test_id) AS tests
FROM user_tests
GROUP BY tenant_id, outcome
