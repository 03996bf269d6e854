-- Definitions that the statements share. Instants are plain timestamps in UTC.
WITH responses AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS items
    FROM api_responses
),
elements AS (
    SELECT response_id, fetched_at, position::INTEGER AS position,
           CASE WHEN json_type(item, '$.id') = 'VARCHAR' THEN item ->> '$.id' END AS api_id,
           CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN item ->> '$.name' END AS name,
           CASE WHEN json_type(item, '$.symbol') = 'VARCHAR' THEN item ->> '$.symbol' END AS symbol,
           CASE WHEN json_type(item, '$.current_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (item ->> '$.current_price')::DOUBLE END AS current_price,
           CASE WHEN json_type(item, '$.market_cap') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (item ->> '$.market_cap')::DOUBLE END AS market_cap,
           CASE WHEN json_type(item, '$.total_volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (item ->> '$.total_volume')::DOUBLE END AS total_volume,
           CASE WHEN json_type(item, '$.circulating_supply') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (item ->> '$.circulating_supply')::DOUBLE END AS circulating_supply,
           CASE WHEN json_type(item, '$.last_updated') = 'VARCHAR' THEN item ->> '$.last_updated' END AS last_updated,
           false AS is_corrupt
    FROM (SELECT response_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS position FROM responses)
    UNION ALL BY NAME
    SELECT response_id, fetched_at, true AS is_corrupt FROM responses WHERE items IS NULL
),
element_ticks AS (
    SELECT response_id, fetched_at, position, name, upper(replace(symbol, 'ß', 'ss')) AS symbol, current_price AS price,
           market_cap, total_volume AS volume, circulating_supply, last_updated AS timestamp, api_id, is_corrupt
    FROM elements
),
published AS (
    SELECT * EXCLUDE (api_id, is_corrupt) FROM element_ticks WHERE is_corrupt OR api_id IN (SELECT api_id FROM watchlist)
),
ticker_entries AS (
    SELECT regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g') AS ticker, api_id, fetched_at
    FROM element_ticks WHERE api_id IS NOT NULL AND symbol IS NOT NULL
),
messages AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS doc
    FROM (SELECT msg_partition, msg_offset, make_timestamp(epoch_us(broker_ts)) AS broker_ts, try(decode(msg_value)) AS text
          FROM topic_messages)
),
landed AS (
    SELECT msg_partition, msg_offset AS ingest_seq, broker_ts AS ingest_ts,
           CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
           CASE WHEN json_type(doc, '$.symbol') = 'VARCHAR' THEN doc ->> '$.symbol' END AS symbol,
           CASE WHEN json_type(doc, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> '$.price')::DOUBLE END AS price,
           CASE WHEN json_type(doc, '$.market_cap') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> '$.market_cap')::DOUBLE END AS market_cap,
           CASE WHEN json_type(doc, '$.volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> '$.volume')::DOUBLE END AS volume,
           CASE WHEN json_type(doc, '$.circulating_supply') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> '$.circulating_supply')::DOUBLE END AS circulating_supply,
           CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR' THEN doc ->> '$.timestamp' END AS timestamp,
           doc IS NULL AS is_corrupt, doc, text
    FROM messages
),
bronze AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ingest_ts)) AS ingest_ts) FROM bronze_ticks
),
timed_bronze AS (
    SELECT * FROM (SELECT *, try_cast(regexp_extract(timestamp, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?)Z$', 1) AS TIMESTAMP) AS quoted_at FROM bronze)
    WHERE quoted_at IS NOT NULL
),
usable AS (
    SELECT * REPLACE (upper(regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g')) AS symbol), symbol AS raw_symbol,
           try_cast(regexp_extract(timestamp, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?)Z$', 1) AS TIMESTAMP) AS quoted_at
    FROM bronze WHERE name IS NOT NULL AND symbol IS NOT NULL AND price > 0
),
bronze_facts AS (
    SELECT sha256(symbol || coalesce('-' || timestamp, '')) AS fact_id, symbol AS coin_id, timestamp, price,
           market_cap AS market_cap_usd, volume AS volume_24h_usd, circulating_supply,
           '2026-05-05T00:00:00.000000Z' AS processed_at
    FROM usable QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY ingest_ts, ingest_seq) = 1
),
silver AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ingest_ts)) AS ingest_ts) FROM silver_ticks
),
keyed_silver AS (
    SELECT *, sha256(symbol || coalesce('-' || timestamp, '')) AS fact_id FROM silver
),
silver_facts AS (
    SELECT fact_id, symbol AS coin_id, timestamp, price, market_cap_usd, volume_24h_usd, circulating_supply, processed_at
    FROM keyed_silver QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY ingest_ts, ingest_seq, processed_at) = 1
),
silver_coins AS (
    SELECT symbol AS coin_id, coin_name, symbol, source, currency, '2026-05-05T01:00:00.000000Z' AS created_at
    FROM silver QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ingest_ts, ingest_seq, processed_at) = 1
),
timed_facts AS (
    SELECT * FROM (SELECT *, try_cast(regexp_extract(timestamp, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?)Z$', 1) AS TIMESTAMP) AS quoted_at FROM fact_market_metrics)
    WHERE quoted_at IS NOT NULL
),
quotes AS (
    SELECT * FROM timed_facts WHERE isfinite(price) AND price > 0
),
closes AS (
    SELECT coin_id, quoted_at::DATE AS day, price AS close, market_cap_usd, volume_24h_usd
    FROM quotes QUALIFY row_number() OVER (PARTITION BY coin_id, day ORDER BY quoted_at DESC, fact_id DESC) = 1
),
close_pairs AS (
    SELECT today.*, before.close AS previous_close, before.market_cap_usd AS previous_cap
    FROM closes today LEFT JOIN closes before ON before.coin_id = today.coin_id AND before.day = today.day - 1
),
log_returns AS (
    SELECT coin_id, day, ln(close / previous_close) AS r FROM close_pairs WHERE previous_close IS NOT NULL
),
correlations AS (
    SELECT a.coin_id, b.coin_id AS peer_id, count(*)::INTEGER AS shared_days, corr(a.r, b.r) AS correlation
    FROM log_returns a JOIN log_returns b ON a.day = b.day AND a.coin_id <> b.coin_id
    GROUP BY ALL HAVING count(*) >= 20 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
),
newest_bronze_quotes AS (
    SELECT symbol, name AS coin_name, quoted_at, price, market_cap AS market_cap_usd, volume AS volume_24h_usd, ingest_ts
    FROM usable WHERE isfinite(price) AND quoted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY quoted_at DESC, ingest_ts, ingest_seq) = 1
),
quality_windows AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, ingest_ts) - to_minutes(15 * step) AS window_start, count(*) AS ticks,
           count(*) FILTER (name IS NULL OR symbol IS NULL OR price IS NULL OR price <= 0) AS skipped,
           skipped / ticks AS skipped_share, skipped >= 3 AND skipped * 10 >= ticks AS alert
    FROM (SELECT *, unnest(range(4)) AS step FROM bronze) GROUP BY 1
),
feed_sessions AS (
    WITH marked AS (
        SELECT *, coalesce(ingest_ts > lag(ingest_ts) OVER (PARTITION BY symbol ORDER BY ingest_ts) + INTERVAL 300 SECONDS, true) AS opens
        FROM (SELECT DISTINCT symbol, ingest_seq, ingest_ts FROM usable)
    )
    SELECT symbol, min(ingest_ts) AS session_start, max(ingest_ts) AS session_end, count(*) AS ticks
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY symbol ORDER BY ingest_ts) AS session FROM marked)
    GROUP BY symbol, session
)
