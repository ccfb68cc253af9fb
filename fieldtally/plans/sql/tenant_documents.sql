-- uses: tenant_config_load, roster_objects
SELECT tenant_id, object_path, bool_and(is_readable) OVER (PARTITION BY tenant_id) AS all_readable
FROM tenant_config_load JOIN roster_objects
  ON IF(ends_with(roster_path, '/'),
        starts_with(object_path, roster_path) AND ends_with(object_path, '.json'),
        object_path = roster_path)
