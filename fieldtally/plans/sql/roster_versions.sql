SELECT object_path, updated_ts, false AS is_current, body FROM roster_uploads
UNION ALL SELECT object_path, updated_ts, true, body FROM main.roster_files
