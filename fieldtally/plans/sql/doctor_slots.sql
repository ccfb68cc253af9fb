-- uses: doctor_metrics
SELECT tenant_id, emp_id,
       row_number() OVER (
           PARTITION BY tenant_id, emp_id
           ORDER BY doctor_id NULLS LAST, doctor_name NULLS LAST, doc_total_camps, total_tests
       ) AS doctor_index,
       doctor_name, doctor_id, doc_total_camps, total_tests, total_rx, total_strips
FROM doctor_metrics
WHERE emp_id IS NOT NULL
