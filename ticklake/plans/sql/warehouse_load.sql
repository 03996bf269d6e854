SELECT * FROM fact_market_metrics LEFT JOIN dim_coin USING (coin_id)
