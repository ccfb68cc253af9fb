-- uses: refresh_runs
SELECT struct_pack(tenant_id, run_no) AS tenant_id FROM main.registry, refresh_runs
