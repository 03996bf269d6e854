SELECT 'orphan_fact' AS check_name, count(*) AS checked, count(*) FILTER (coin_id NOT IN (SELECT coin_id FROM dim_coin)) AS failed
FROM fact_market_metrics
UNION ALL
SELECT 'wrong_fact_id', count(*), count(*) FILTER (fact_id <> sha256(coin_id || coalesce('-' || timestamp, ''))) FROM fact_market_metrics
UNION ALL
SELECT 'bad_timestamp', count(*), count(*) - (SELECT count(*) FROM timed_facts) FROM fact_market_metrics
UNION ALL
SELECT 'bad_price', count(*), count(*) FILTER (NOT (isfinite(price) AND price > 0)) FROM fact_market_metrics
UNION ALL
SELECT 'coin_without_facts', count(*), count(*) FILTER (coin_id NOT IN (SELECT coin_id FROM fact_market_metrics)) FROM dim_coin
UNION ALL
SELECT 'coin_id_not_symbol', count(*), count(*) FILTER (coin_id <> symbol) FROM dim_coin
