-- uses: tenant_config_load, version_objects, version_entries
-- Every tenant's employees at the end of each day.
WITH days AS (
    SELECT unnest(range(min(updated_ts)::DATE, DATE '2025-07-01', INTERVAL 1 DAY))::DATE AS day
    FROM roster_versions
), in_force AS (
    SELECT day, max(object_path) AS object_path
    FROM days JOIN version_objects ON is_readable AND object_path.updated_ts::DATE <= day
    GROUP BY day, object_path.path
)
SELECT tenant_id, day, emp_id, mr_name AS name,
       IF(lower(mr_designation) IN ('abm', 'rbm', 'sm'), lower(mr_designation), 'mr') AS designation,
       coalesce(abm_name, '') AS abm_name, coalesce(rbm_name, '') AS rbm_name,
       coalesce(sm_name, '') AS sm_name, state, city, hq,
       list_position(['mr', 'abm', 'rbm', 'sm'], designation) AS role_rank
FROM tenant_config_load
JOIN in_force ON IF(ends_with(roster_path, '/'),
                    starts_with(object_path.path, roster_path) AND ends_with(object_path.path, '.json'),
                    object_path.path = roster_path)
JOIN version_entries USING (object_path)
QUALIFY row_number() OVER (PARTITION BY tenant_id, day, emp_id ORDER BY object_path DESC, position DESC) = 1
    AND mr_name IS DISTINCT FROM 'Training'
