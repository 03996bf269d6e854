WITH held AS (
    SELECT coin_id, quoted_at::DATE AS day, price,
           epoch_ms(least(lead(quoted_at) OVER (PARTITION BY coin_id ORDER BY quoted_at, fact_id), (day + 1)::TIMESTAMP)) - epoch_ms(quoted_at) AS ms
    FROM quotes
)
SELECT coin_id, day, sum(price * ms) / sum(ms) AS twap, sum(ms)::BIGINT AS covered_ms, count(*) AS quotes FROM held GROUP BY 1, 2
