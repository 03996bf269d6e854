SELECT y.coin_id, count(*)::INTEGER AS shared_days,
       CASE WHEN min(x.r) < max(x.r) THEN regr_slope(y.r, x.r) END AS beta,
       CASE WHEN min(x.r) < max(x.r) THEN regr_intercept(y.r, x.r) END AS alpha,
       CASE WHEN min(x.r) < max(x.r) AND min(y.r) < max(y.r) THEN corr(y.r, x.r) END AS correlation
FROM log_returns y JOIN log_returns x ON x.day = y.day AND x.coin_id = 'QVX' AND y.coin_id <> 'QVX'
GROUP BY 1 HAVING count(*) >= 10
