SELECT ingest_seq, symbol, ingest_ts, quoted_at,
       max(quoted_at) OVER (PARTITION BY symbol ORDER BY ingest_ts, ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
       epoch_ms(newest_before) - epoch_ms(quoted_at) AS behind_ms
FROM (SELECT DISTINCT * FROM usable WHERE quoted_at IS NOT NULL) QUALIFY quoted_at < newest_before
