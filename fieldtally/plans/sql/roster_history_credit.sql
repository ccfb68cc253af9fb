-- uses: camps, clean_roster, document_employees
WITH switches AS (
    SELECT tenant_id, max(updated_ts)::DATE AS switch_day
    FROM tenant_documents JOIN roster_files USING (object_path)
    WHERE all_readable
    GROUP BY ALL
), credited AS (
    SELECT tenant_id, emp_id, camp_day, switch_day,
           [d.sm_name, d.rbm_name, d.abm_name] AS newer,
           IF(camp_day >= switch_day, newer, [s.sm_name, s.rbm_name, s.abm_name]) AS names
    FROM camps
    LEFT JOIN switches USING (tenant_id)
    LEFT JOIN clean_roster s USING (tenant_id, emp_id)
    LEFT JOIN document_employees d USING (tenant_id, emp_id)
    WHERE tenant_id IN (SELECT tenant_id FROM tenant_config)
)
SELECT tenant_id, date_trunc('month', camp_day)::DATE AS report_month,
       names[1] AS sm_name, names[2] AS rbm_name, names[3] AS abm_name,
       count(*) AS camps, count(DISTINCT emp_id) AS employees,
       count(*) FILTER (switch_day IS NOT NULL AND names IS DISTINCT FROM newer) AS moved_camps
FROM credited
GROUP BY ALL
