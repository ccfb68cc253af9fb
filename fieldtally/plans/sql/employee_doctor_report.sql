-- uses: employees, doctor_slots
WITH activity AS (
    SELECT tenant_id, emp_id, sum(doc_total_camps)::BIGINT AS total_camps,
           list(struct_pack(doctor_name, doctor_id, doc_total_camps, total_tests, total_rx,
                            total_strips) ORDER BY doctor_index) AS doctors
    FROM doctor_slots
    GROUP BY ALL
)
SELECT e.* EXCLUDE (region_list), total_camps, coalesce(doctors, []) AS doctors
FROM employees e LEFT JOIN activity USING (tenant_id, emp_id)
