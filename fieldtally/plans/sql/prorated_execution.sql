-- uses: daily_nodes, camps, tenant_config_load
WITH staff AS (
    SELECT *, designation = IF(policy = 'area_worker', 'abm', 'mr') AS is_worker
    FROM daily_nodes JOIN tenant_config_load USING (tenant_id)
), team_days AS (
    SELECT tenant_id, day, sm_name, rbm_name, abm_name, count(*) FILTER (is_worker) AS workers,
           quota * IF(policy = 'per_area', 1, count(*)) AS owed, 0 AS own, 0 AS other
    FROM staff
    WHERE is_worker OR policy = 'per_area' AND designation = 'abm'
    GROUP BY tenant_id, day, sm_name, rbm_name, abm_name, policy, quota
    UNION ALL
    SELECT tenant_id, day, sm_name, rbm_name, abm_name, 0, 0, IF(is_worker, 1, 0), IF(is_worker, 0, 1)
    FROM (SELECT *, camp_day AS day FROM camps) LEFT JOIN staff USING (tenant_id, emp_id, day)
), totals AS (
    SELECT tenant_id, date_trunc('month', day)::DATE AS report_month,
           CASE grouping(sm_name, rbm_name, abm_name)
               WHEN 0 THEN 'team' WHEN 1 THEN 'region' WHEN 3 THEN 'zone' ELSE 'tenant' END AS level,
           sm_name, rbm_name, abm_name, sum(workers)::BIGINT AS worker_days,
           sum(other)::BIGINT AS other_camps, sum(own)::BIGINT AS total_camps,
           sum(owed)::DOUBLE / max(day(last_day(day))) AS expected_camps
    FROM team_days
    WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-06-30'
      AND tenant_id IN (SELECT tenant_id FROM tenant_config_load WHERE is_registered)
    GROUP BY tenant_id, report_month, ROLLUP (sm_name, rbm_name, abm_name)
)
SELECT *,
       coalesce(round_even(total_camps / nullif(expected_camps, 0) * 100, 0), 0)::BIGINT AS execution_percent
FROM totals
WHERE level = 'tenant' OR sm_name IS NOT NULL
