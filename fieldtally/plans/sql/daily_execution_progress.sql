-- uses: repaired_hierarchy, camps
WITH days AS (
    SELECT tenant_id, sm_name, rbm_name, camp_day, count(c.tests) AS camps,
           4 * count(DISTINCT emp_id) AS expected_camps
    FROM (SELECT *, DATE '2025-06-01' + unnest(range(30))::INTEGER AS camp_day
          FROM repaired_hierarchy WHERE designation = 'mr')
    LEFT JOIN camps c USING (tenant_id, emp_id, camp_day)
    GROUP BY ALL
)
SELECT tenant_id, sm_name, rbm_name, camp_day, camps,
       sum(camps) OVER (PARTITION BY tenant_id, sm_name, rbm_name ORDER BY camp_day)::BIGINT
           AS camps_to_date,
       expected_camps, camps_to_date * 30 >= expected_camps * day(camp_day) AS on_pace
FROM days
