-- uses: roster_versions
-- Takes the place of `roster_objects` for the timeline: each upload is an object of its own.
SELECT struct_pack(path := object_path, updated_ts, is_current) AS object_path, body,
       CASE WHEN json_valid(body)
            THEN json_type(body) = 'OBJECT' AND list_has_all(['OBJECT'], json_type(body, '$.*'))
            ELSE false END AS is_readable
FROM roster_versions
