-- uses: test_summary, rx_summary
WITH bookings AS (
    SELECT tenant_id, o_id, coalesce(sum(total_rx), 0)::BIGINT AS total_rx,
           coalesce(sum(total_strips), 0)::BIGINT AS total_strips
    FROM rx_summary
    GROUP BY ALL
), claimed AS (
    SELECT *, (SELECT count(*) FROM test_summary v
               WHERE v.tenant_id = b.tenant_id AND v.o_id = b.o_id) AS claims
    FROM bookings b
)
SELECT tenant_id, o_id, IF(claims = 0, 'lost', 'shared') AS finding, claims, total_rx, total_strips,
       total_rx * (claims - 1) AS excess_rx
FROM claimed
WHERE claims <> 1
