-- uses: valid_tests
SELECT tenant_id, emp_id, doctor_id, o_id, camp_day, count(DISTINCT test_id) AS tests
FROM valid_tests
GROUP BY ALL
