SELECT msg_partition, ingest_seq AS msg_offset, name AS coin_name,
       upper(regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g')) AS symbol, price, timestamp,
       CASE WHEN ingest_ts >= '2026-05-02' AND json_type(doc, '$.venue') = 'VARCHAR' THEN doc ->> '$.venue' END AS venue,
       CASE WHEN ingest_ts >= '2026-05-02' AND json_type(doc, '$.is_stale') = 'BOOLEAN' THEN (doc ->> '$.is_stale')::BOOLEAN END AS is_stale
FROM landed WHERE name IS NOT NULL AND symbol IS NOT NULL AND price > 0
