-- uses: daily_nodes
WITH pairs AS (
    SELECT tenant_id, emp_id, day, y.designation AS yesterday, t.designation AS today,
           [y.sm_name, y.rbm_name, y.abm_name] <> [t.sm_name, t.rbm_name, t.abm_name] AS path_differs,
           day = min(day) OVER (PARTITION BY tenant_id, emp_id) AS is_first_day
    FROM daily_nodes t
    FULL JOIN (SELECT * REPLACE (day + 1 AS day) FROM daily_nodes) y USING (tenant_id, emp_id, day)
), by_role AS (
    SELECT *, unnest(list_distinct([yesterday, today])) AS designation
    FROM pairs
    WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-06-30'
), counted AS (
    SELECT tenant_id, date_trunc('month', day)::DATE AS report_month, designation,
           count(*) FILTER (day(day) = 1 AND yesterday = designation) AS opening_staff,
           count(*) FILTER (is_first_day) AS joiners,
           count(*) FILTER (yesterday IS NULL AND NOT is_first_day) AS returners,
           count(*) FILTER (yesterday <> designation) AS from_other_roles,
           count(*) FILTER (today IS NULL) AS leavers,
           count(*) FILTER (today <> designation) AS to_other_roles,
           count(*) FILTER (day = last_day(day) AND today = designation) AS closing_staff,
           count(*) FILTER (yesterday = today AND path_differs) AS reassignments,
           count(*) FILTER (today = designation) / max(day(last_day(day))) AS mean_staff
    FROM by_role
    GROUP BY ALL
)
SELECT *, leavers / nullif(mean_staff, 0) * 100 AS turnover_percent FROM counted
