SELECT * EXCLUDE (precedence)
FROM (SELECT *, 1 AS precedence FROM dim_coin UNION ALL SELECT *, 2 FROM silver_coins)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY precedence) = 1
