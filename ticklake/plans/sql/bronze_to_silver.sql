SELECT ingest_seq, ingest_ts, name AS coin_name, symbol, price, market_cap AS market_cap_usd, volume AS volume_24h_usd,
       circulating_supply, timestamp, '2026-05-05T00:00:00.000000Z' AS processed_at, 'coingecko' AS source, 'USD' AS currency
FROM usable
