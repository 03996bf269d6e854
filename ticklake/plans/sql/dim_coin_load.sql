SELECT * FROM dim_coin
UNION ALL
SELECT * FROM silver_coins ANTI JOIN dim_coin USING (symbol)
