SELECT coin_id, date_trunc('hour', quoted_at) AS hour_start, first(price ORDER BY quoted_at, fact_id) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY quoted_at, fact_id) AS close, count(*) AS quotes,
       last(volume_24h_usd ORDER BY quoted_at, fact_id) AS volume_24h_usd
FROM quotes GROUP BY 1, 2
