-- uses: entry_columns
SELECT object_path, emp_id, mr_name, mr_designation, coalesce(abm_name, '') AS abm_name,
       coalesce(rbm_name, '') AS rbm_name, coalesce(sm_name, '') AS sm_name, state, city, hq
FROM entry_columns
WHERE ends_with(object_path, '.json')
QUALIFY position = max(position) OVER (PARTITION BY object_path, emp_id)
    AND mr_name IS DISTINCT FROM 'Training'
