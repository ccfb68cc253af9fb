-- uses: hierarchy_nodes
WITH lists AS (
    SELECT tenant_id, emp_id, own_camps,
           CASE WHEN NOT json_valid(region_list) THEN json_array(region_list)
                WHEN json_type(region_list) = 'ARRAY' THEN region_list::JSON
                ELSE json_array(region_list) END AS towns
    FROM hierarchy_nodes JOIN roster USING (tenant_id, emp_id)
), covered AS (
    SELECT DISTINCT tenant_id, emp_id, own_camps, trim(t.value ->> '$', ' ') AS town
    FROM lists, json_each(towns) AS t
    WHERE t.type = 'VARCHAR' AND town <> ''
), shares AS (
    SELECT *, own_camps / count(*) OVER (PARTITION BY tenant_id, emp_id) AS share FROM covered
)
SELECT tenant_id, town, count(*) AS employees, count(*) FILTER (own_camps > 0) AS active_employees,
       sum(share) AS shared_camps
FROM shares
GROUP BY ALL
