-- uses: camps
WITH quartiles AS (
    SELECT tenant_id,
           list(tests ORDER BY tests)[ceil(count(*) / 4)::BIGINT] AS lower_quartile,
           list(tests ORDER BY tests)[ceil(3 * count(*) / 4)::BIGINT] AS upper_quartile
    FROM camps
    GROUP BY tenant_id
)
SELECT * FROM camps JOIN quartiles USING (tenant_id)
WHERE tests > upper_quartile + 3 * greatest(upper_quartile - lower_quartile, 1)
