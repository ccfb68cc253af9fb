-- uses: waterfall_per_rep
WITH cells AS (
    SELECT tenant_id,
           unnest(['emp_id', 'name', 'rbm_name', 'state', 'city', 'designation', 'hq',
                   'total_camps', 'expected_camps', 'execution_percent']) AS column_name,
           unnest([emp_id, name, rbm_name, state, city, designation, hq, total_camps::VARCHAR,
                   expected_camps::VARCHAR, execution_percent::VARCHAR]) AS cell
    FROM waterfall_per_rep
)
SELECT tenant_id, column_name, greatest(max(length(cell)), length(column_name))::INTEGER AS longest,
       greatest(longest + 2, 10) AS width
FROM cells
GROUP BY tenant_id, column_name
