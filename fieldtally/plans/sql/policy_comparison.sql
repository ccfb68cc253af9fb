-- uses: all_waterfalls
WITH totals AS (
    SELECT tenant_id, policy, count(row_order) AS waterfall_rows,
           count(*) FILTER (is_synthetic) AS synthetic_rows,
           sum(IF(designation = 'sm', total_camps, 0))::BIGINT AS total_camps,
           sum(IF(designation = 'sm', expected_camps, 0))::BIGINT AS expected_camps
    FROM (SELECT tenant_id,
                 unnest(['per_rep', 'per_rep_reconciled', 'per_area', 'area_worker']) AS policy
          FROM tenant_config)
    LEFT JOIN all_waterfalls USING (tenant_id, policy)
    GROUP BY ALL
)
SELECT *, IF(expected_camps = 0, 0, round_even(total_camps / expected_camps * 100, 0))::BIGINT
              AS execution_percent
FROM totals
