WITH lags AS (SELECT DISTINCT ingest_seq, ingest_ts, (epoch_us(ingest_ts) - epoch_us(quoted_at)) / 1e6 AS delay FROM timed_bronze)
SELECT date_trunc('hour', ingest_ts) AS hour_start, count(*) AS ticks, median(delay) AS median_lag, max(delay) AS max_lag,
       count(*) FILTER (delay > 600) AS late, count(*) FILTER (delay < 0) AS ahead
FROM lags GROUP BY 1
