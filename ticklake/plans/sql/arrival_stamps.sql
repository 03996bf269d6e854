SELECT ingest_seq, strftime(ingest_ts, '%Y-%m-%dT%H:%M:%S.%fZ') AS arrived_at FROM bronze
