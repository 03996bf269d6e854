WITH keyed AS (
    SELECT *, upper(regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g')) AS coin_id,
           sha256(upper(regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g')) || coalesce('-' || timestamp, '')) AS fact_id,
           coalesce(name IS NOT NULL AND symbol IS NOT NULL AND price > 0, false) AS was_usable,
           CASE WHEN json_type(doc, '$.price') = 'VARCHAR'
                 AND regexp_full_match(doc ->> '$.price', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(doc ->> '$.price' AS DOUBLE) END AS quoted
    FROM landed
),
repaired AS (
    SELECT msg_partition, ingest_seq, ingest_ts, fact_id, coin_id, coalesce(name, coin_name) AS coin_name,
           coalesce(price, CASE WHEN isfinite(quoted) THEN quoted END) AS price
    FROM keyed LEFT JOIN (SELECT coin_id, coin_name FROM dim_coin) USING (coin_id) WHERE NOT was_usable
),
judged AS (
    SELECT *, CASE WHEN fact_id IN (SELECT fact_id FROM fact_market_metrics)
                     OR fact_id IN (SELECT fact_id FROM keyed WHERE was_usable)
                     OR row_number() OVER (PARTITION BY fact_id ORDER BY ingest_ts, msg_partition, ingest_seq) > 1
                   THEN 'covered' ELSE 'recovered' END AS outcome
    FROM repaired WHERE coin_id IS NOT NULL AND coin_name IS NOT NULL AND price > 0
)
SELECT msg_partition, ingest_seq AS msg_offset, coalesce(outcome, 'unusable') AS outcome, fact_id, coin_id, coin_name, price
FROM (SELECT msg_partition, ingest_seq FROM repaired) LEFT JOIN judged USING (msg_partition, ingest_seq)
