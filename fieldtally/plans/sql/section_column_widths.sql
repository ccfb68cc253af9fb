-- uses: own_section_rows
WITH cells AS (
    SELECT tenant_id, policy, section_no, section_label,
           unnest(['emp_id', 'name', 'abm_name', 'rbm_name', 'sm_name', 'state', 'city',
                   'designation', 'hq', 'total_camps', 'expected_camps', 'execution_percent'])
               AS column_name,
           unnest([emp_id, name, abm_name, rbm_name, sm_name, state, city, designation, hq,
                   total_camps::VARCHAR, expected_camps::VARCHAR, execution_percent::VARCHAR]) AS cell
    FROM own_section_rows
)
SELECT tenant_id, section_no, section_label, column_name,
       greatest(max(length(cell)), length(column_name))::INTEGER AS longest,
       greatest(longest + 2, 10) AS width
FROM cells
WHERE NOT (column_name = 'abm_name' AND policy IN ('per_rep', 'per_area'))
  AND NOT (column_name = 'sm_name' AND policy = 'per_rep')
GROUP BY tenant_id, section_no, section_label, column_name
