SELECT object_path, body,
       CASE WHEN json_valid(body)
            THEN json_type(body) = 'OBJECT' AND list_has_all(['OBJECT'], json_type(body, '$.*'))
            ELSE false END AS is_readable
FROM roster_files
