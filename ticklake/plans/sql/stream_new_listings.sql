SELECT symbol, raw_symbol, name AS coin_name, price AS first_price, ingest_ts AS first_seen
FROM usable ANTI JOIN dim_coin USING (symbol)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ingest_ts, ingest_seq) = 1
