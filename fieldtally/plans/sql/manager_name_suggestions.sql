-- uses: missing_managers
-- DuckDB's levenshtein counts bytes, so each pair is first respelt with one byte per character.
WITH pairs AS (
    SELECT tenant_id, designation, m.name, n.emp_id AS suggested_emp_id, n.name AS suggested_name,
           regexp_extract_all(trim(regexp_replace(lower(m.name), '[\s\pZ]+', ' ', 'g')), '.') AS one,
           regexp_extract_all(trim(regexp_replace(lower(n.name), '[\s\pZ]+', ' ', 'g')), '.') AS other,
           list_sort(list_distinct(one || other)) AS alphabet
    FROM missing_managers m JOIN hierarchy_nodes n USING (tenant_id, designation)
    WHERE n.name IS NOT NULL
), measured AS (
    SELECT *, levenshtein(
        coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''), ''),
        coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN other], ''), '')
    )::INTEGER AS distance
    FROM pairs
), best AS (
    FROM measured
    WHERE distance <= 2
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, designation, name ORDER BY distance, suggested_emp_id) = 1
)
SELECT tenant_id, designation, name, suggested_emp_id, suggested_name, distance
FROM missing_managers LEFT JOIN best USING (tenant_id, designation, name)
