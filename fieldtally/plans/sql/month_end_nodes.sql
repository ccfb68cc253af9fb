-- uses: daily_nodes, monthly_camps
-- Takes the place of `hierarchy_nodes` for the history: each month of a tenant is a tenant of its own.
SELECT struct_pack(tenant_id, report_month) AS tenant_id, n.* EXCLUDE (tenant_id, day, report_month),
       coalesce(camps, 0) AS own_camps
FROM (SELECT *, date_trunc('month', day)::DATE AS report_month FROM daily_nodes) n
LEFT JOIN monthly_camps USING (tenant_id, report_month, emp_id)
WHERE day = last_day(day) AND day >= DATE '2025-03-01'
