WITH sightings AS (
    SELECT DISTINCT symbol, coin_name, ingest_seq, processed_at, try_cast(regexp_extract(timestamp, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?)Z$', 1) AS TIMESTAMP) AS quoted_at
    FROM silver
),
starts AS (
    SELECT * FROM sightings WHERE quoted_at IS NOT NULL
    QUALIFY coin_name IS DISTINCT FROM lag(coin_name) OVER (PARTITION BY symbol ORDER BY quoted_at, ingest_seq, processed_at)
)
SELECT symbol, (row_number() OVER runs)::INTEGER AS version, coin_name, quoted_at AS valid_from,
       lead(quoted_at) OVER runs AS valid_to, lead(quoted_at) OVER runs IS NULL AS is_current
FROM starts WINDOW runs AS (PARTITION BY symbol ORDER BY quoted_at, ingest_seq, processed_at)
