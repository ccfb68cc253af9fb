-- uses: form_members
SELECT tenant_id, product, date_trunc('month', camp_ts)::DATE AS report_month, count(*) AS entries,
       coalesce(sum(rx_count), 0)::BIGINT AS total_rx, coalesce(sum(strips), 0)::BIGINT AS total_strips
FROM live_forms JOIN form_members USING (form_no)
WHERE camp_ts IS NOT NULL AND contains(entry, '|')
GROUP BY ALL
