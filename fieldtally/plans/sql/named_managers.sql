-- uses: hierarchy_nodes
WITH mentions AS (
    SELECT tenant_id, unnest(['abm', 'rbm', 'sm']) AS level,
           unnest([abm_name, rbm_name, sm_name]) AS mentioned
    FROM hierarchy_nodes
)
SELECT tenant_id, level AS designation, mentioned AS name, count(*) AS named_by,
       (SELECT count(*) FROM hierarchy_nodes n
        WHERE n.tenant_id = m.tenant_id AND n.designation = m.level AND n.name = m.mentioned)
           AS holders
FROM mentions m
WHERE mentioned <> ''
GROUP BY tenant_id, level, mentioned
