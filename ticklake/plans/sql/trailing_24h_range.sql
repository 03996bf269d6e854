SELECT fact_id, coin_id, quoted_at, price, max(price) OVER last_day AS high_24h, min(price) OVER last_day AS low_24h,
       count(*) OVER last_day AS quotes_24h
FROM quotes WINDOW last_day AS (PARTITION BY coin_id ORDER BY epoch_ms(quoted_at) RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW)
