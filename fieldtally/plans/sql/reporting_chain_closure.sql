-- uses: hierarchy_nodes
WITH RECURSIVE bosses AS (
    SELECT n.tenant_id, n.emp_id, b.emp_id AS boss
    FROM (SELECT *, unnest([abm_name, rbm_name, sm_name]) AS boss_name, unnest([1, 2, 3]) AS level
          FROM hierarchy_nodes) n
    JOIN hierarchy_nodes b ON b.tenant_id = n.tenant_id AND b.name = n.boss_name
    WHERE n.boss_name <> '' AND n.boss_name IS DISTINCT FROM n.name
    QUALIFY row_number() OVER (
        PARTITION BY n.tenant_id, n.emp_id ORDER BY n.level, b.role_rank DESC, b.emp_id) = 1
), walks AS (
    SELECT tenant_id, emp_id, boss AS ancestor_id, [boss] AS visited FROM bosses
    UNION ALL
    SELECT w.tenant_id, w.emp_id, b.boss, list_append(w.visited, b.boss)
    FROM walks w JOIN bosses b ON b.tenant_id = w.tenant_id AND b.emp_id = w.ancestor_id
    WHERE NOT list_contains(w.visited, b.boss)
)
SELECT tenant_id, emp_id, ancestor_id, len(visited)::INTEGER AS distance,
       bool_or(ancestor_id = emp_id) OVER (PARTITION BY tenant_id, emp_id) AS on_loop
FROM walks
QUALIFY ancestor_id <> emp_id
