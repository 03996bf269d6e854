SELECT fact_id, coin_id, timestamp, market_cap_usd, price * circulating_supply AS implied_cap, implied_cap / market_cap_usd - 1 AS deviation
FROM fact_market_metrics
WHERE isfinite(price) AND price > 0 AND isfinite(market_cap_usd) AND market_cap_usd > 0
  AND isfinite(circulating_supply) AND circulating_supply > 0 AND abs(deviation) > 0.05
