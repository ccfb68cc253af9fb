WITH RECURSIVE aliases AS (
    SELECT DISTINCT tenant_id, emp_id, doctor_id,
           trim(regexp_replace(trim(regexp_replace(lower(doctor_name), '[\s\pZ]+', ' ', 'g')),
                               '^dr[. ]', '')) AS folded
    FROM user_tests
    WHERE doctor_id IS NOT NULL
), links AS (
    SELECT DISTINCT tenant_id, a.doctor_id AS one, b.doctor_id AS other
    FROM aliases a JOIN aliases b USING (tenant_id, emp_id, folded)
    WHERE folded <> ''
), reached AS (
    SELECT tenant_id, doctor_id, doctor_id AS member FROM aliases
    UNION
    SELECT r.tenant_id, r.doctor_id, l.other
    FROM reached r JOIN links l ON l.tenant_id = r.tenant_id AND l.one = r.member
)
SELECT tenant_id, doctor_id, min(member) AS cluster_id, count(DISTINCT member) AS cluster_size
FROM reached
GROUP BY ALL
