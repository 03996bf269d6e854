SELECT * FROM bronze_facts ANTI JOIN fact_market_metrics USING (fact_id)
