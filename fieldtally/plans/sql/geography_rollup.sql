-- uses: hierarchy_nodes
WITH places AS (
    SELECT tenant_id, ['tenant', 'state', 'city', 'hq'][depth] AS geo_level,
           IF(depth > 1, coalesce(state, ''), NULL) AS state,
           IF(depth > 2, coalesce(city, ''), NULL) AS city,
           IF(depth > 3, coalesce(hq, ''), NULL) AS hq, own_camps
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS depth FROM hierarchy_nodes WHERE designation = 'mr')
)
SELECT tenant_id, geo_level, state, city, hq, count(*) AS reps,
       count(*) FILTER (own_camps > 0) AS active_reps, sum(own_camps)::BIGINT AS total_camps,
       4 * count(*) AS expected_camps,
       round_even(total_camps / expected_camps * 100, 0)::BIGINT AS execution_percent
FROM places
GROUP BY tenant_id, geo_level, state, city, hq
