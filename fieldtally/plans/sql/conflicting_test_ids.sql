-- uses: valid_tests
SELECT tenant_id, test_id, count(DISTINCT (emp_id, doctor_id, o_id, camp_day)) AS filings,
       count(DISTINCT emp_id) AS employees, min(camp_day) AS first_day, max(camp_day) AS last_day
FROM valid_tests
WHERE test_id IS NOT NULL
GROUP BY tenant_id, test_id
HAVING filings > 1
