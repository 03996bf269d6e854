SELECT lower(symbol) AS symbol_key, count(*) AS row_count, count(DISTINCT ingest_seq) AS messages,
       min(ingest_ts) AS first_arrival, max(ingest_ts) AS last_arrival
FROM silver GROUP BY 1
