SELECT ingest_seq, 'bronze/' || coalesce(lower(symbol), 'unknown') || strftime(ingest_ts, '/%Y-%m-%d_%H-%M-%S.json') AS object_key
FROM bronze
