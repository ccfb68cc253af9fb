-- uses: monthly_waterfalls
SELECT unnest(tenant_id), row_order, emp_id, name, designation, rbm_name, sm_name,
       total_camps, expected_camps, execution_percent
FROM monthly_waterfalls
