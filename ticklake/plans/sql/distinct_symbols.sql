SELECT DISTINCT lower(symbol) AS symbol_key FROM silver
