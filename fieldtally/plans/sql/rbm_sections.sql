-- uses: own_section_rows
SELECT tenant_id, row_order, section_no, section_label, emp_id, name, designation, rbm_name,
       state, city, hq, total_camps, expected_camps, execution_percent
FROM own_section_rows
