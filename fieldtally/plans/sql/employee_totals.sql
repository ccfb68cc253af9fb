-- uses: doctor_metrics
SELECT tenant_id, emp_id, count(*) AS slots,
       sum(doc_total_camps)::BIGINT AS total_camps, sum(total_tests)::BIGINT AS total_tests
FROM doctor_metrics
WHERE emp_id IS NOT NULL
GROUP BY ALL
