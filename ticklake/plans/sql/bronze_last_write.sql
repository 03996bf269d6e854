WITH named AS (
    SELECT DISTINCT 'bronze/' || coalesce(lower(symbol), 'unknown') || strftime(ingest_ts, '/%Y-%m-%d_%H-%M-%S.json') AS object_key, *
    FROM bronze
)
SELECT *, count(*) OVER (PARTITION BY object_key) - 1 AS overwritten
FROM named QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY object_key)
