SELECT msg_partition, ingest_seq, ingest_ts, coalesce(lower(symbol), 'unknown') AS symbol_key,
       name, symbol, price, market_cap, volume, circulating_supply, timestamp, is_corrupt
FROM landed
