SELECT ingest_ts::DATE AS day, count(*) AS ticks,
       count(*) FILTER (name IS NOT NULL AND symbol IS NOT NULL AND price > 0) AS loaded, ticks - loaded AS skipped,
       ticks - count(name) AS null_name, ticks - count(symbol) AS null_symbol, ticks - count(price) AS null_price,
       count(*) FILTER (price <= 0) AS nonpositive_price
FROM bronze GROUP BY ROLLUP (day)
