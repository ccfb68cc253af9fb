-- uses: waterfall_per_rep, orphan_reps
WITH reps AS (
    SELECT w.*, o.reason IS NOT NULL AS is_orphan
    FROM waterfall_per_rep w LEFT JOIN orphan_reps o USING (tenant_id, emp_id)
    WHERE designation = 'mr'
), compared AS (
    SELECT m.tenant_id, m.row_order, m.name, m.designation, m.is_synthetic,
           m.total_camps, coalesce(sum(r.total_camps), 0)::BIGINT AS shown_camps,
           m.expected_camps, coalesce(sum(r.expected_camps), 0)::BIGINT AS shown_expected
    FROM waterfall_per_rep m
    LEFT JOIN reps r ON r.tenant_id = m.tenant_id AND r.sm_name = m.sm_name
        AND (m.designation = 'sm' OR r.rbm_name = m.rbm_name)
        AND (m.designation <> 'abm' OR IF(m.is_synthetic, r.is_orphan, r.abm_name = m.abm_name))
    WHERE m.designation <> 'mr'
    GROUP BY ALL
)
SELECT * FROM compared WHERE total_camps <> shown_camps OR expected_camps <> shown_expected
