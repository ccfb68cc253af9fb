-- uses: valid_tests, tenant_config_load
WITH visits AS (
    SELECT DISTINCT tenant_id, date_trunc('month', camp_day)::DATE AS report_month, emp_id,
           doctor_id, doctor_name, IF(product_key IS NULL, o_id, NULL) AS unmerged_o_id,
           count(DISTINCT camp_day) AS camps, count(DISTINCT test_id) AS tests
    FROM valid_tests JOIN tenant_config_load USING (tenant_id)
    WHERE is_registered
    GROUP BY tenant_id, report_month, emp_id, doctor_id, doctor_name, o_id, product_key
)
SELECT tenant_id, report_month, emp_id, sum(camps) AS camps FROM visits GROUP BY ALL
