SELECT * REPLACE (coalesce(abm_name, '') AS abm_name, coalesce(rbm_name, '') AS rbm_name,
                  coalesce(sm_name, '') AS sm_name)
FROM roster
WHERE mr_name IS DISTINCT FROM 'Training'
