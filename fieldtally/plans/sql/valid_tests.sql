SELECT *, CAST(camp_ts AS DATE) AS camp_day
FROM user_tests
WHERE status_code = 200 AND is_deleted = 0 AND camp_ts IS NOT NULL
