SELECT symbol, coin_name, source, currency, ingest_ts, ingest_seq, processed_at
FROM silver QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ingest_ts, ingest_seq, processed_at) = 1
