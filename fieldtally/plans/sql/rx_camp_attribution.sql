-- uses: rx_entries, camps
WITH credited AS (
    SELECT e.tenant_id, c.camp_day IS NOT NULL AS matched, c.emp_id, c.doctor_id,
           c.camp_day < e.camp_ts::DATE AS is_follow_up, rx_count, strips
    FROM (SELECT *, row_number() OVER () AS entry_no FROM rx_entries) e
    LEFT JOIN camps c
        ON c.tenant_id = e.tenant_id AND c.o_id = e.o_id AND c.camp_day <= e.camp_ts::DATE
    QUALIFY row_number() OVER (
        PARTITION BY entry_no ORDER BY c.camp_day DESC, c.emp_id NULLS LAST, c.doctor_id NULLS LAST
    ) = 1
)
SELECT tenant_id, matched, emp_id, doctor_id, count(*) AS rx_rows,
       count(*) FILTER (is_follow_up) AS follow_up_rows,
       coalesce(sum(rx_count), 0)::BIGINT AS total_rx, coalesce(sum(strips), 0)::BIGINT AS total_strips
FROM credited
GROUP BY ALL
