-- uses: employee_totals
SELECT tenant_id, emp_id, total_camps AS reported_camps, booked_camps, field_days
FROM employee_totals
JOIN (SELECT tenant_id, emp_id, sum(total_camps)::BIGINT AS booked_camps
      FROM test_summary GROUP BY ALL) USING (tenant_id, emp_id)
JOIN (SELECT tenant_id, emp_id, count(DISTINCT camp_day) AS field_days
      FROM counted_tests GROUP BY ALL) USING (tenant_id, emp_id)
WHERE NOT (total_camps = booked_camps AND booked_camps = field_days)
