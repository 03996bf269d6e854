SELECT symbol, timestamp, count(DISTINCT (price, market_cap_usd, volume_24h_usd, circulating_supply)) AS versions,
       count(DISTINCT ingest_seq) AS messages,
       first(price ORDER BY ingest_ts, ingest_seq, processed_at) AS first_price,
       last(price ORDER BY ingest_ts, ingest_seq, processed_at) AS last_price,
       min(ingest_ts) AS first_arrival, max(ingest_ts) AS last_arrival
FROM silver GROUP BY symbol, timestamp HAVING versions > 1
