-- uses: entry_attributes
SELECT object_path, position, emp_id,
       max(content) FILTER (attribute = 'mr_name') AS mr_name,
       max(content) FILTER (attribute = 'mr_designation') AS mr_designation,
       max(content) FILTER (attribute = 'abm_name') AS abm_name,
       max(content) FILTER (attribute = 'rbm_name') AS rbm_name,
       max(content) FILTER (attribute = 'sm_name') AS sm_name,
       max(content) FILTER (attribute = 'state') AS state,
       max(content) FILTER (attribute = 'city') AS city,
       max(content) FILTER (attribute = 'mr_region') AS hq
FROM object_entries LEFT JOIN entry_attributes USING (object_path, position)
GROUP BY ALL
