-- uses: shown_rows
-- Takes the place of `waterfall_rows` under the reconciled policy.
WITH reps AS (SELECT * FROM shown_rows WHERE designation = 'mr'),
teams AS (
    SELECT tenant_id, 'abm' AS designation, abm_name AS name,
           sum(total_camps) AS camps, sum(expected_camps) AS quota
    FROM reps GROUP BY ALL
    UNION ALL
    SELECT tenant_id, 'rbm', rbm_name, sum(total_camps), sum(expected_camps) FROM reps GROUP BY ALL
    UNION ALL
    SELECT tenant_id, 'sm', sm_name, sum(total_camps), sum(expected_camps) FROM reps GROUP BY ALL
)
SELECT s.* REPLACE (coalesce(camps, total_camps)::BIGINT AS total_camps,
                    coalesce(quota, expected_camps)::BIGINT AS expected_camps)
FROM shown_rows s LEFT JOIN teams USING (tenant_id, designation, name)
