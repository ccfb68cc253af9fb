-- is: entry_columns, roster_objects=version_objects
