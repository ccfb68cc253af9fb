-- uses: rbm_summary, off_role_activity, employee_totals, own_section_rows
-- The catalogue of a hand-over, without the locations.
WITH fixed_rows AS (
    SELECT tenant_id, 1 AS sheet_no, total_camps
    FROM employees LEFT JOIN employee_totals USING (tenant_id, emp_id)
    UNION ALL SELECT tenant_id, 2, total_camps FROM own_waterfalls
    UNION ALL SELECT tenant_id, 3, total_camps FROM rbm_summary
    UNION ALL SELECT tenant_id, 4, overall_total_camps FROM off_role_activity
), fixed_sheets AS (
    SELECT tenant_id, unnest([1, 2, 3, 4]) AS sheet_no,
           unnest(['Sheet1', 'Waterfall Summary', 'RBM Summary',
                   IF(policy = 'area_worker', 'Non ABM Tests', 'Non MR Tests')]) AS sheet_name
    FROM tenant_config_load SEMI JOIN employees USING (tenant_id)
), sheets AS (
    SELECT tenant_id, sheet_no, sheet_name, count(r.sheet_no) AS row_count, sum(total_camps) AS camps
    FROM fixed_sheets LEFT JOIN fixed_rows r USING (tenant_id, sheet_no)
    GROUP BY ALL
    UNION ALL
    SELECT tenant_id, section_no + 4, section_label, count(*), sum(total_camps)
    FROM own_section_rows
    GROUP BY ALL
)
SELECT tenant_id, sheet_no::BIGINT AS sheet_no,
       IF(regexp_matches(tenant_name, '[^\s\pZ\x0b\x1c-\x1f\x85]'), tenant_name, tenant_id)
           || '_employee_doctor_report' AS report_name,
       sheet_name, row_count, coalesce(camps, 0)::BIGINT AS camps
FROM sheets JOIN tenant_config USING (tenant_id)
