-- uses: roster_objects
SELECT object_path, e.id AS position, e.key AS emp_id, e.value AS entry
FROM roster_objects, json_each(CASE WHEN is_readable THEN body ELSE '{}' END) AS e
