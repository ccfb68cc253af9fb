-- uses: refresh_runs
SELECT a.* REPLACE (struct_pack(tenant_id, run_no) AS tenant_id)
FROM main.rx a JOIN refresh_runs ON synced_ts IS NULL OR synced_ts < cut
