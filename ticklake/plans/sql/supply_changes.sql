SELECT fact_id, coin_id, quoted_at, lag(circulating_supply) OVER (PARTITION BY coin_id ORDER BY quoted_at, fact_id) AS previous_supply,
       circulating_supply, circulating_supply / previous_supply - 1 AS change, CASE WHEN change > 0 THEN 'mint' ELSE 'burn' END AS kind
FROM timed_facts WHERE isfinite(circulating_supply) AND circulating_supply > 0 QUALIFY abs(change) > 0.01
