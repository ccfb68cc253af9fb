-- uses: report_sizes, latest_entries
WITH further AS (
    SELECT tenant_id, count(DISTINCT attribute) AS attributes
    FROM latest_entries SEMI JOIN employees USING (tenant_id, emp_id)
    JOIN entry_attributes USING (object_path, position)
    WHERE attribute NOT IN ('mr_name', 'mr_designation', 'abm_name', 'rbm_name', 'sm_name', 'state', 'city',
                            'mr_region', 'region_list')
    GROUP BY ALL
), tenants AS (
    SELECT *, CASE policy WHEN 'per_rep' THEN 13 WHEN 'per_area' THEN 14 ELSE 15 END AS width,
           (SELECT max(slots) FROM employee_totals x SEMI JOIN employees USING (tenant_id, emp_id)
            WHERE x.tenant_id = s.tenant_id) AS slots,
           (SELECT count(*) FROM own_waterfalls x
            WHERE x.tenant_id = s.tenant_id AND designation <> 'sm') AS section_rows
    FROM report_sizes s LEFT JOIN further USING (tenant_id)
), sizes AS (
    SELECT tenant_id,
           unnest(['employee_doctor', 'waterfall', 'rbm_summary', 'off_role', 'sections']) AS table_name,
           unnest([employees, waterfall_rows, rbm_rows, off_role_rows, section_rows]) AS row_count,
           unnest([12 + coalesce(attributes, 0) + 6 * coalesce(slots, 0), width, width, 8, width + 2])
               AS column_count
    FROM tenants
)
FROM sizes WHERE row_count > 0
