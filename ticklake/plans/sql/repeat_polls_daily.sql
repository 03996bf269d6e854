WITH polls AS (
    SELECT symbol, ingest_ts::DATE AS day, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY ingest_ts, ingest_seq) AS poll
    FROM (SELECT DISTINCT * FROM usable)
)
SELECT symbol, day, count(*) AS ticks, count(*) FILTER (poll = 1) AS new_quotes, (ticks - new_quotes) / ticks AS repeat_share
FROM polls GROUP BY symbol, day
