-- uses: rx_entries
SELECT tenant_id, o_id, camp_ts,
       sum(rx_count)::BIGINT AS total_rx, sum(strips)::BIGINT AS total_strips
FROM rx_entries
GROUP BY ALL
