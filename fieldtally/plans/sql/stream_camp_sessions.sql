-- uses: valid_tests
WITH marked AS (
    SELECT *, coalesce(camp_ts > lag(camp_ts) OVER timeline + INTERVAL 60 MINUTE, true) AS opens
    FROM valid_tests
    WHERE emp_id IS NOT NULL AND camp_ts <> camp_day::TIMESTAMP
    WINDOW timeline AS (PARTITION BY tenant_id, emp_id ORDER BY camp_ts)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY tenant_id, emp_id ORDER BY camp_ts) AS session_no
    FROM marked
)
SELECT tenant_id, emp_id, min(camp_ts) AS session_start, max(camp_ts) AS session_end,
       count(DISTINCT test_id) AS tests
FROM numbered
GROUP BY tenant_id, emp_id, session_no
