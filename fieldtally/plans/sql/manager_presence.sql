-- uses: repaired_hierarchy
WITH blocks AS (
    SELECT tenant_id, 'abm' AS block_level, sm_name, rbm_name, abm_name, designation, name
    FROM repaired_hierarchy
    UNION ALL
    SELECT tenant_id, 'rbm', sm_name, rbm_name, NULL, designation, name FROM repaired_hierarchy
    UNION ALL
    SELECT tenant_id, 'sm', sm_name, NULL, NULL, designation, name FROM repaired_hierarchy
)
SELECT tenant_id, block_level, sm_name, rbm_name, abm_name, count(*) AS members,
       count(*) FILTER (designation = 'mr') AS reps,
       count(*) FILTER (designation = block_level) AS managers,
       count(*) FILTER (designation = block_level AND name = coalesce(abm_name, rbm_name, sm_name))
           > 0 AS has_named_manager
FROM blocks
GROUP BY ALL
