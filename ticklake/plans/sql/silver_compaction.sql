SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY processed_at) = 1
