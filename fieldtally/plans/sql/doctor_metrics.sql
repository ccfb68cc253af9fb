-- uses: test_summary, rx_summary
WITH visits AS (
    SELECT v.*, t.product_key,
           (SELECT sum(total_rx) FROM rx_summary r
            WHERE r.tenant_id = v.tenant_id AND r.o_id = v.o_id) AS booking_rx,
           (SELECT sum(total_strips) FROM rx_summary r
            WHERE r.tenant_id = v.tenant_id AND r.o_id = v.o_id) AS booking_strips
    FROM test_summary v JOIN tenant_config_load t USING (tenant_id)
)
SELECT tenant_id, emp_id, doctor_name, doctor_id, total_camps AS doc_total_camps,
       coalesce(sum(booking_rx), 0)::BIGINT AS total_rx,
       coalesce(sum(booking_strips), 0)::BIGINT AS total_strips,
       total_tests
FROM visits
GROUP BY tenant_id, emp_id, doctor_name, doctor_id, total_camps, total_tests,
         CASE WHEN product_key IS NULL THEN o_id END
