SELECT symbol, timestamp, price, market_cap_usd, volume_24h_usd, circulating_supply, ingest_ts, ingest_seq, processed_at, fact_id
FROM keyed_silver QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY ingest_ts, ingest_seq, processed_at) = 1
