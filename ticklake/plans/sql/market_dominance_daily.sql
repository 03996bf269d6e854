SELECT day, coin_id, market_cap_usd, market_cap_usd / sum(market_cap_usd) OVER whole_day AS dominance,
       (row_number() OVER ranking)::INTEGER AS cap_rank,
       sum(market_cap_usd) OVER ranking / sum(market_cap_usd) OVER whole_day AS cumulative_dominance
FROM closes WHERE isfinite(market_cap_usd) AND market_cap_usd > 0
WINDOW whole_day AS (PARTITION BY day), ranking AS (PARTITION BY day ORDER BY market_cap_usd DESC, coin_id)
