SELECT a.coin_id, a.day, a.close,
       avg(b.close) FILTER (b.day > a.day - 7) AS average_7d, (count(*) FILTER (b.day > a.day - 7))::INTEGER AS days_7d,
       avg(b.close) AS average_30d, count(*)::INTEGER AS days_30d
FROM closes a JOIN closes b ON a.coin_id = b.coin_id AND b.day BETWEEN a.day - 29 AND a.day GROUP BY 1, 2, 3
