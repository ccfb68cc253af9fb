-- uses: doctor_metrics
WITH doctors AS (
    SELECT tenant_id, doctor_id, sum(total_rx)::BIGINT AS total_rx,
           sum(total_strips)::BIGINT AS total_strips, sum(total_tests)::BIGINT AS total_tests,
           count(DISTINCT emp_id) AS employees
    FROM doctor_metrics
    WHERE doctor_id IS NOT NULL
    GROUP BY ALL
)
SELECT tenant_id,
       row_number() OVER (PARTITION BY tenant_id
                          ORDER BY total_rx DESC, total_strips DESC, doctor_id)::INTEGER AS place,
       * EXCLUDE (tenant_id), total_rx / nullif(total_tests, 0) AS rx_per_test
FROM doctors
WHERE total_rx > 0
QUALIFY place <= 10
