WITH verdicts AS (
    SELECT coalesce(g.coin_id, s.coin_id) AS coin_id,
           CASE WHEN g.fact_id IS NULL THEN 'silver_only'
                WHEN s.fact_id IS NULL THEN 'gold_only'
                WHEN s.price = g.price AND s.market_cap_usd IS NOT DISTINCT FROM g.market_cap_usd
                 AND s.volume_24h_usd IS NOT DISTINCT FROM g.volume_24h_usd
                 AND s.circulating_supply IS NOT DISTINCT FROM g.circulating_supply THEN 'matching'
                ELSE 'differing' END AS verdict
    FROM silver_facts s FULL JOIN fact_market_metrics g ON s.fact_id = g.fact_id
)
SELECT coin_id, count(*) FILTER (verdict = 'matching') AS matching, count(*) FILTER (verdict = 'differing') AS differing,
       count(*) FILTER (verdict = 'silver_only') AS silver_only, count(*) FILTER (verdict = 'gold_only') AS gold_only
FROM verdicts GROUP BY coin_id
