SELECT (SELECT count(*) FROM silver) AS silver_rows,
       (SELECT count(*) FROM dim_coin) AS existing_dim_rows,
       (SELECT count(*) FROM fact_market_metrics) AS existing_fact_rows,
       (SELECT count(*) FROM silver_coins ANTI JOIN dim_coin USING (symbol)) AS new_dim_rows,
       (SELECT count(*) FROM silver_facts ANTI JOIN fact_market_metrics USING (fact_id)) AS new_fact_rows
