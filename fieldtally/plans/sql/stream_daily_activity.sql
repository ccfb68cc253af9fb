SELECT tenant_id, camp_ts::DATE AS camp_day, count(*) AS uploads,
       count(*) FILTER (is_valid IS NOT true) AS rejected,
       count(DISTINCT test_id) FILTER (is_valid) AS tests,
       count(DISTINCT emp_id) FILTER (is_valid) AS employees,
       count(DISTINCT (emp_id, doctor_id, o_id)) FILTER (is_valid) AS camps
FROM (SELECT *, status_code = 200 AND is_deleted = 0 AS is_valid FROM user_tests)
WHERE camp_ts IS NOT NULL
GROUP BY ALL
