-- uses: hierarchy_nodes, camps
WITH months AS (
    SELECT tenant_id, emp_id, report_month, count(camp_day) AS camps
    FROM (SELECT *, make_date(2025, unnest([3, 4, 5, 6]), 1) AS report_month
          FROM hierarchy_nodes WHERE designation = 'mr')
    LEFT JOIN (SELECT *, date_trunc('month', camp_day)::DATE AS report_month FROM camps)
        USING (tenant_id, emp_id, report_month)
    GROUP BY ALL
), runs AS (
    SELECT *, camps - lag(camps) OVER so_far AS camps_change,
           count(*) FILTER (camps >= 4) OVER so_far AS months_met
    FROM months
    WINDOW so_far AS (PARTITION BY tenant_id, emp_id ORDER BY report_month)
)
SELECT * EXCLUDE (months_met),
       count(*) FILTER (camps < 4) OVER (
           PARTITION BY tenant_id, emp_id, months_met ORDER BY report_month)::INTEGER AS miss_streak
FROM runs
