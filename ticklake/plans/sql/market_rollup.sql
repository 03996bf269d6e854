WITH tiered AS (
    SELECT *, date_trunc('week', day)::DATE AS week_start,
           CASE WHEN market_cap_usd IS NULL OR NOT isfinite(market_cap_usd) OR market_cap_usd <= 0 THEN 'unknown'
                WHEN market_cap_usd >= 1e9 THEN 'large' WHEN market_cap_usd >= 1e7 THEN 'mid' ELSE 'small' END AS tier
    FROM closes
)
SELECT week_start, tier, count(DISTINCT coin_id) AS coins, count(*) AS coin_days,
       sum(volume_24h_usd) FILTER (isfinite(volume_24h_usd) AND volume_24h_usd >= 0) AS volume_usd
FROM tiered GROUP BY CUBE (week_start, tier) HAVING count(*) > 0
