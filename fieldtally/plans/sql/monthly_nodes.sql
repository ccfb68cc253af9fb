-- uses: hierarchy_nodes, monthly_camps
-- Takes the place of `nodes` for the history: each month of a tenant is a tenant of its own.
SELECT n.* REPLACE (struct_pack(tenant_id, report_month) AS tenant_id,
                    coalesce(camps, 0) AS own_camps),
       false AS is_synthetic, 4 AS rep_quota
FROM (SELECT *, make_date(2025, unnest([3, 4, 5, 6]), 1) AS report_month FROM hierarchy_nodes) n
LEFT JOIN monthly_camps USING (tenant_id, report_month, emp_id)
