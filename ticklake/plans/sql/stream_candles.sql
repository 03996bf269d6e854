WITH ticks AS (
    SELECT * REPLACE (upper(regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g')) AS symbol),
           try_cast(regexp_extract(timestamp, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?)Z$', 1) AS TIMESTAMP) AS quoted_at
    FROM landed WHERE name IS NOT NULL AND symbol IS NOT NULL AND price > 0
),
firsts AS (
    SELECT * FROM ticks WHERE quoted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY ingest_ts, msg_partition, ingest_seq) = 1
)
SELECT symbol, time_bucket(INTERVAL 5 MINUTES, quoted_at) AS window_start,
       first(price ORDER BY quoted_at, ingest_ts, msg_partition, ingest_seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY quoted_at, ingest_ts, msg_partition, ingest_seq) AS close, count(*) AS quotes
FROM firsts GROUP BY 1, 2
