-- uses: area_kept_rows
WITH open_zones AS (
    SELECT DISTINCT tenant_id, sm_name, rbm_name, abm_name
    FROM area_base_rows
    ANTI JOIN (FROM area_kept_rows WHERE designation = 'sm') USING (tenant_id, sm_name)
), open_regions AS (
    FROM open_zones
    ANTI JOIN (FROM area_kept_rows WHERE designation = 'rbm') USING (tenant_id, sm_name, rbm_name)
), new_areas AS (
    SELECT o.*, (
        SELECT coalesce(sum(total_camps), 0) FROM area_kept_rows k
        WHERE k.designation = 'mr' AND k.tenant_id = o.tenant_id AND k.sm_name = o.sm_name
          AND k.rbm_name = o.rbm_name AND k.abm_name = o.abm_name
    ) AS total_camps
    FROM open_regions o
    ANTI JOIN (FROM area_kept_rows WHERE designation = 'abm')
        USING (tenant_id, sm_name, rbm_name, abm_name)
    WHERE abm_name <> ''
), all_areas AS (
    FROM new_areas UNION ALL BY NAME FROM area_kept_rows WHERE designation = 'abm'
), new_regions AS (
    SELECT DISTINCT tenant_id, sm_name, rbm_name, (
        SELECT coalesce(sum(total_camps), 0) FROM all_areas a
        WHERE a.tenant_id = o.tenant_id AND a.rbm_name = o.rbm_name AND a.sm_name <= o.sm_name
    ) AS total_camps
    FROM open_regions o
    WHERE rbm_name <> ''
), all_regions AS (
    FROM new_regions UNION ALL BY NAME FROM area_kept_rows WHERE designation = 'rbm'
), new_zones AS (
    SELECT DISTINCT tenant_id, sm_name, (
        SELECT coalesce(sum(total_camps), 0) FROM all_regions r
        WHERE r.tenant_id = o.tenant_id AND r.sm_name = o.sm_name
    ) AS total_camps
    FROM open_zones o
    WHERE sm_name <> ''
)
SELECT tenant_id, 'abm' AS designation, sm_name, rbm_name, abm_name, abm_name AS name,
       total_camps::BIGINT AS total_camps
FROM new_areas
UNION ALL
SELECT tenant_id, 'rbm', sm_name, rbm_name, '', rbm_name, total_camps::BIGINT FROM new_regions
UNION ALL
SELECT tenant_id, 'sm', sm_name, '', '', sm_name, total_camps::BIGINT FROM new_zones
