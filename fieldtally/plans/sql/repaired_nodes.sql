-- uses: nodes
WITH anchored AS (
    SELECT *,
           first(CASE WHEN name = abm_name THEN rbm_name END) OVER (
               PARTITION BY tenant_id, abm_name
               ORDER BY name IS DISTINCT FROM abm_name, role_rank DESC, emp_id
           ) <> rbm_name AS stray_area,
           first(CASE WHEN designation = 'rbm' AND name = rbm_name THEN sm_name END) OVER (
               PARTITION BY tenant_id, rbm_name
               ORDER BY designation <> 'rbm' OR name IS DISTINCT FROM rbm_name, emp_id
           ) <> sm_name AS stray_region
    FROM nodes
)
SELECT * EXCLUDE (stray_area, stray_region) REPLACE (
           IF(stray_area AND designation = 'abm', 'Vacant (' || rbm_name || ')', name) AS name,
           IF(stray_area, 'Vacant (' || rbm_name || ')', abm_name) AS abm_name,
           IF(stray_region, 'Vacant (' || sm_name || ')', rbm_name) AS rbm_name
       )
FROM anchored
