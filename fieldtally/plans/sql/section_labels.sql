-- uses: sectioned_waterfall
WITH RECURSIVE names AS (
    SELECT tenant_id, rbm_name,
           row_number() OVER (PARTITION BY tenant_id ORDER BY min(row_order)) AS section_no,
           regexp_replace(rbm_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS stripped
    FROM sectioned_waterfall
    GROUP BY tenant_id, rbm_name
    HAVING bool_or(designation <> 'sm')
), wishes AS (
    SELECT *, IF(stripped = '',
                 repeat(' ', row_number() OVER (PARTITION BY tenant_id, stripped ORDER BY section_no)),
                 translate(left(stripped, 31), '/\:[]?*', '---()')) AS wanted
    FROM names
), labelled AS (
    SELECT DISTINCT tenant_id, 0::BIGINT AS section_no,
           ['Sheet1', 'Waterfall Summary', 'RBM Summary', 'Non MR Tests', 'Non ABM Tests'] AS taken
    FROM wishes
    UNION ALL
    SELECT w.tenant_id, w.section_no, list_append(taken, [
        label FOR label IN
            [wanted] || [left(wanted, 31 - length('_' || n)) || '_' || n FOR n IN range(1, len(taken))]
        IF NOT list_contains(taken, label)][1])
    FROM labelled l JOIN wishes w ON w.tenant_id = l.tenant_id AND w.section_no = l.section_no + 1
)
SELECT tenant_id, section_no, rbm_name, taken[-1] AS section_label
FROM wishes JOIN labelled USING (tenant_id, section_no)
