-- uses: counted_tests
SELECT tenant_id, emp_id, doctor_id, doctor_name, o_id,
       count(DISTINCT test_id) AS total_tests, count(DISTINCT camp_day) AS total_camps
FROM counted_tests
GROUP BY ALL
