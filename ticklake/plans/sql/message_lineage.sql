WITH coined AS (
    SELECT *, CASE WHEN name IS NOT NULL AND price > 0 THEN upper(regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g')) END AS coin_id
    FROM landed
),
keyed AS (
    SELECT *, sha256(coin_id || coalesce('-' || timestamp, '')) AS fact_id FROM coined
),
kept AS (
    SELECT fact_id, msg_partition AS kept_partition, ingest_seq AS kept_offset
    FROM keyed ANTI JOIN fact_market_metrics USING (fact_id) WHERE fact_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY ingest_ts, ingest_seq, msg_partition) = 1
)
SELECT msg_partition, ingest_seq AS msg_offset,
       CASE WHEN is_corrupt THEN 'corrupt'
            WHEN coin_id IS NULL THEN 'skipped'
            WHEN kept_offset IS NULL THEN 'stored'
            WHEN kept_partition = msg_partition AND kept_offset = ingest_seq THEN 'loaded'
            ELSE 'duplicate' END AS fate,
       coin_id, fact_id, kept_partition, kept_offset
FROM keyed LEFT JOIN kept USING (fact_id)
