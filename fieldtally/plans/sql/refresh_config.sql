-- uses: refresh_runs
-- The run's number goes before the path, inside any padding and quotes.
SELECT t.* REPLACE (struct_pack(tenant_id, run_no) AS tenant_id,
                    regexp_replace(roster_path, '^([\s\pZ]*''*"*)', '\1#' || run_no || ':') AS roster_path)
FROM main.tenant_config t, refresh_runs
