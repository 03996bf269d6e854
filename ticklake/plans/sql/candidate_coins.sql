SELECT * FROM silver_coins
