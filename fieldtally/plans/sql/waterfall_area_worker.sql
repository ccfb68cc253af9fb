-- uses: area_worker_rollup
WITH shown AS (
    SELECT r.*, n.state, n.city, n.hq, false AS is_synthetic
    FROM area_worker_rollup r JOIN hierarchy_nodes n USING (tenant_id, emp_id)
    QUALIFY r.designation = 'abm' OR emp_id = min(emp_id) OVER (
        PARTITION BY tenant_id, r.designation, r.sm_name, IF(r.designation = 'rbm', r.rbm_name, ''))
), headless AS (
    FROM shown ANTI JOIN (FROM shown WHERE designation = 'sm') USING (tenant_id, sm_name)
), areas_by_region_name AS (
    SELECT tenant_id, rbm_name, sum(total_camps) AS camps, sum(expected_camps) AS quota
    FROM shown WHERE designation = 'abm' GROUP BY ALL
), inserted AS (
    SELECT DISTINCT tenant_id, 'rbm' AS designation, rbm_name AS name, sm_name, rbm_name, camps, quota
    FROM headless
    JOIN areas_by_region_name USING (tenant_id, rbm_name)
    ANTI JOIN (FROM shown WHERE designation = 'rbm') USING (tenant_id, sm_name, rbm_name)
    UNION ALL
    SELECT tenant_id, 'sm', sm_name, sm_name, '', sum(total_camps), sum(expected_camps)
    FROM headless
    GROUP BY tenant_id, sm_name, designation
    QUALIFY row_number() OVER (PARTITION BY tenant_id, sm_name ORDER BY designation = 'abm') = 1
), filled AS (
    FROM shown
    UNION ALL BY NAME
    SELECT * EXCLUDE (camps, quota), camps::BIGINT AS total_camps, quota::BIGINT AS expected_camps,
           0 AS execution_percent, '' AS abm_name, '' AS emp_id, '' AS state, '' AS city, '' AS hq,
           true AS is_synthetic
    FROM inserted
    WHERE name <> ''
)
SELECT tenant_id,
       row_number() OVER (
           PARTITION BY tenant_id
           ORDER BY sm_name, designation = 'sm', rbm_name, designation = 'rbm', abm_name,
                    name NULLS LAST, emp_id
       ) AS row_order,
       emp_id, name, abm_name, rbm_name, sm_name, state, city, designation, hq,
       total_camps, expected_camps, execution_percent, is_synthetic
FROM filled
