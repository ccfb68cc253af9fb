SELECT object_path, strlen(body) AS size_bytes FROM roster_files WHERE ends_with(object_path, '.json')
