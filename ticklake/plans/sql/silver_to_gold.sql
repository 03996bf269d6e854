SELECT * FROM fact_market_metrics
UNION ALL
SELECT * FROM silver_facts ANTI JOIN fact_market_metrics USING (fact_id)
