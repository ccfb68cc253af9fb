-- uses: area_base_rows
SELECT *
FROM area_base_rows
WHERE CASE designation WHEN 'abm' THEN name = abm_name WHEN 'rbm' THEN name = rbm_name
                       WHEN 'sm' THEN name = sm_name ELSE true END
