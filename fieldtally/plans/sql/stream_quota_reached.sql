-- uses: camps
SELECT tenant_id, emp_id, date_trunc('month', camp_day)::DATE AS report_month, camp_day AS reached_day
FROM camps
WHERE emp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant_id, emp_id, report_month ORDER BY camp_day) = 4
