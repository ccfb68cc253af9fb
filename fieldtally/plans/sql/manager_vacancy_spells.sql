-- uses: daily_nodes
WITH mentions AS (
    SELECT tenant_id, day, role_rank, unnest([2, 3, 4]) AS level,
           unnest(['abm', 'rbm', 'sm']) AS designation, unnest([abm_name, rbm_name, sm_name]) AS name
    FROM daily_nodes
), vacant_days AS (
    SELECT tenant_id, designation, name, day, count(*) AS reports,
           day - row_number() OVER (PARTITION BY tenant_id, designation, name ORDER BY day)::INTEGER AS spell
    FROM mentions ANTI JOIN daily_nodes USING (tenant_id, day, designation, name)
    WHERE role_rank < level AND name <> '' AND day <= DATE '2025-06-24'
    GROUP BY tenant_id, designation, name, day
), spells AS (
    SELECT tenant_id, designation, name, min(day) AS first_day, max(day) AS last_day,
           count(*)::INTEGER AS days, max(reports) AS peak_reports
    FROM vacant_days
    GROUP BY tenant_id, designation, name, spell
)
SELECT *,
       CASE WHEN last_day = DATE '2025-06-24' THEN 'open'
            WHEN EXISTS (FROM daily_nodes n
                         WHERE n.tenant_id = s.tenant_id AND n.designation = s.designation
                           AND n.name = s.name AND n.day = s.last_day + 1) THEN 'filled'
            ELSE 'no_reports' END AS outcome
FROM spells s
