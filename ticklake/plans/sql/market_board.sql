WITH latest AS (
    SELECT *, isfinite(market_cap_usd) AND market_cap_usd > 0 AS is_ranked
    FROM quotes QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY quoted_at DESC, fact_id DESC) = 1
),
earlier AS (
    SELECT coin_id, last(quotes.price ORDER BY quotes.quoted_at, quotes.fact_id) AS price
    FROM quotes JOIN latest USING (coin_id) WHERE quotes.quoted_at <= latest.quoted_at - INTERVAL 24 HOURS GROUP BY coin_id
)
SELECT coin_id, coin_name, quoted_at, latest.price, market_cap_usd, volume_24h_usd, latest.price / earlier.price - 1 AS change_24h,
       CASE WHEN is_ranked THEN rank() OVER (PARTITION BY is_ranked ORDER BY market_cap_usd DESC) END::INTEGER AS cap_rank
FROM latest LEFT JOIN earlier USING (coin_id) LEFT JOIN dim_coin USING (coin_id)
