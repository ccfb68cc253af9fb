-- uses: hierarchy_nodes
WITH mentions AS (
    SELECT tenant_id, 'abm' AS designation, 2 AS level, abm_name AS name FROM hierarchy_nodes
    UNION ALL SELECT tenant_id, 'rbm', 3, rbm_name FROM hierarchy_nodes
    UNION ALL SELECT tenant_id, 'sm', 4, sm_name FROM hierarchy_nodes
)
SELECT tenant_id, designation, name, count(*) AS named_by,
       row_number() OVER (PARTITION BY tenant_id ORDER BY level DESC, name) = 1 AS gets_placeholder
FROM mentions ANTI JOIN hierarchy_nodes USING (tenant_id, designation, name)
WHERE name <> ''
GROUP BY tenant_id, designation, level, name
