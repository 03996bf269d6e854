SELECT symbol AS raw_symbol, count(*) AS ticks, upper(regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g')) AS symbol
FROM bronze GROUP BY bronze.symbol
