-- uses: live_forms
-- The first member of each name in each form, with the numbers on both sides of its bar.
WITH members AS (
    SELECT form_no, m.key AS product, CASE WHEN m.type = 'VARCHAR' THEN m.value ->> '$' END AS entry
    FROM live_forms, json_each(CASE WHEN is_object THEN prescriptions ELSE '{}' END) AS m
    QUALIFY row_number() OVER (PARTITION BY form_no, m.key ORDER BY m.id) = 1
)
SELECT *,
       TRY_CAST(regexp_extract(entry, '^ *([+-]?[0-9]+) *\|', 1) AS INTEGER) AS rx_count,
       TRY_CAST(regexp_extract(entry, '^[^|]*\| *([+-]?[0-9]+) *$', 1) AS INTEGER) AS strips
FROM members
