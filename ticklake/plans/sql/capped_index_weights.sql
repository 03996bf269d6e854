-- Hands the excess on step by step; after five steps no further coin can reach the cap.
WITH RECURSIVE steps(step, day, coin_id, market_cap_usd, weight) AS (
    SELECT 0, day, coin_id, market_cap_usd, market_cap_usd / sum(market_cap_usd) OVER (PARTITION BY day)
    FROM closes WHERE isfinite(market_cap_usd) AND market_cap_usd > 0
    UNION ALL
    SELECT step + 1, day, coin_id, market_cap_usd,
           CASE WHEN weight >= 0.2 THEN 0.2
                ELSE market_cap_usd * (1 - 0.2 * count(*) FILTER (weight >= 0.2) OVER (PARTITION BY day))
                     / sum(market_cap_usd) FILTER (weight < 0.2) OVER (PARTITION BY day) END
    FROM steps WHERE step < 6
)
SELECT day, coin_id, market_cap_usd,
       CASE WHEN count(*) OVER (PARTITION BY day) <= 5 THEN 1 / count(*) OVER (PARTITION BY day) ELSE weight END AS weight
FROM steps WHERE step = 6
