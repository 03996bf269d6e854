SELECT coin_id, date_trunc('hour', quoted_at) + to_hours(step) AS grid_time, price, quoted_at
FROM (SELECT *, unnest(range(25)) AS step FROM quotes)
WHERE grid_time >= quoted_at AND grid_time < quoted_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY coin_id, grid_time ORDER BY quoted_at DESC, fact_id DESC) = 1
