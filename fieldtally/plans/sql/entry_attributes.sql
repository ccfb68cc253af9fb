-- uses: object_entries
SELECT object_path, position, a.key AS attribute, a.type AS kind, a.value ->> '$' AS content
FROM object_entries, json_each(entry) AS a
QUALIFY row_number() OVER (PARTITION BY object_path, position, a.key ORDER BY a.id DESC) = 1
