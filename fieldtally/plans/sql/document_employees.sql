-- uses: latest_entries
-- Takes the place of `employees` in report runs.
SELECT tenant_id, emp_id, mr_name, mr_designation, coalesce(abm_name, '') AS abm_name,
       coalesce(rbm_name, '') AS rbm_name, coalesce(sm_name, '') AS sm_name, state, city, hq
FROM latest_entries
WHERE mr_name IS DISTINCT FROM 'Training'
