-- uses: area_backfill_rows
WITH filled AS (
    FROM area_kept_rows
    UNION ALL BY NAME
    SELECT *, '' AS emp_id, '' AS state, '' AS city, '' AS hq, true AS is_synthetic
    FROM area_backfill_rows
), regions AS (
    SELECT *, sum(IF(designation = 'abm', 2, 0)) OVER (PARTITION BY tenant_id, rbm_name) AS region_quota
    FROM filled
), quotas AS (
    SELECT *, CASE designation WHEN 'mr' THEN 0 WHEN 'abm' THEN 2 WHEN 'rbm' THEN region_quota
              ELSE sum(IF(designation = 'rbm', region_quota, 0)) OVER (PARTITION BY tenant_id, sm_name)
              END::BIGINT AS quota
    FROM regions
)
SELECT tenant_id,
       row_number() OVER (
           PARTITION BY tenant_id
           ORDER BY sm_name, designation = 'sm', rbm_name, designation = 'rbm', abm_name,
                    designation = 'abm', emp_id
       ) AS row_order,
       emp_id, name, abm_name, rbm_name, sm_name, state, city, designation, hq,
       total_camps, quota AS expected_camps,
       IF(quota = 0, 0, round_even(total_camps / quota * 100, 0))::BIGINT AS execution_percent,
       is_synthetic
FROM quotas
