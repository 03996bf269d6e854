SELECT a.coin_id, a.day, count(*)::INTEGER AS return_days, CASE WHEN count(*) >= 5 THEN stddev_samp(b.r) * sqrt(365) END AS volatility
FROM log_returns a JOIN log_returns b ON a.coin_id = b.coin_id AND b.day BETWEEN a.day - 13 AND a.day GROUP BY 1, 2
