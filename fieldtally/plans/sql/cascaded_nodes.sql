-- uses: repaired_nodes
-- Takes the place of `totalled_nodes` under the per-area policy.
WITH areas AS (
    SELECT *, sum(IF(designation = 'mr', own_camps, 0)) OVER area AS area_camps
    FROM repaired_nodes
    WINDOW area AS (PARTITION BY tenant_id, abm_name)
), regions AS (
    SELECT *, sum(IF(designation = 'abm', area_camps, 0)) OVER region AS region_camps,
           sum(IF(designation = 'abm', 2, 0)) OVER region AS region_quota
    FROM areas
    WINDOW region AS (PARTITION BY tenant_id, rbm_name)
), zones AS (
    SELECT *, sum(IF(designation = 'rbm', region_camps, 0)) OVER top AS zone_camps,
           sum(IF(designation = 'rbm', region_quota, 0)) OVER top AS zone_quota
    FROM regions
    WINDOW top AS (PARTITION BY tenant_id, sm_name)
)
SELECT *, [own_camps, area_camps, region_camps, zone_camps][role_rank]::BIGINT AS total_camps,
       [0, 2, region_quota, zone_quota][role_rank]::BIGINT AS expected_camps
FROM zones
