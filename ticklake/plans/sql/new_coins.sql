SELECT * FROM silver_coins ANTI JOIN dim_coin USING (symbol)
