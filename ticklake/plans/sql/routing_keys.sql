SELECT symbol, count(*) AS ticks, coalesce(lower(symbol), 'unknown') AS symbol_key FROM bronze GROUP BY symbol
