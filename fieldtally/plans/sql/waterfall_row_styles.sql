-- uses: own_waterfalls
SELECT tenant_id, row_order, name, designation,
       CASE designation WHEN 'abm' THEN 'FFF7CE' WHEN 'rbm' THEN 'F8CBAD' WHEN 'sm' THEN 'E4DFEC'
                        ELSE 'FFFFFF' END AS fill,
       designation IN ('rbm', 'sm') OR (designation = 'abm' AND policy <> 'area_worker') AS bold
FROM own_waterfalls
