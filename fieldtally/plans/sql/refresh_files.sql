-- uses: refresh_runs, roster_versions
SELECT '#' || run_no || ':' || object_path AS object_path, body
FROM roster_versions v JOIN refresh_runs ON updated_ts < cut
QUALIFY row_number() OVER (PARTITION BY run_no, v.object_path ORDER BY updated_ts DESC, is_current DESC) = 1
