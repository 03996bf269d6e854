WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM usable WHERE isfinite(price) AND quoted_at IS NOT NULL)
    QUALIFY coalesce(quoted_at > max(quoted_at) OVER (
        PARTITION BY symbol ORDER BY ingest_ts, ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT ingest_seq, symbol, quoted_at, price, lag(quoted_at) OVER feed AS previous_quoted_at, lag(price) OVER feed AS previous_price,
       price / previous_price - 1 AS change
FROM accepted WINDOW feed AS (PARTITION BY symbol ORDER BY quoted_at) QUALIFY abs(change) > 0.05
