WITH moves AS (SELECT coin_id, day, close, close / previous_close - 1 AS daily_return FROM close_pairs),
ranked AS (
    SELECT *, 'gainer' AS side, row_number() OVER (PARTITION BY day ORDER BY daily_return DESC, coin_id) AS position
    FROM moves WHERE daily_return > 0
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY day ORDER BY daily_return, coin_id) FROM moves WHERE daily_return < 0
)
SELECT day, side, position::INTEGER AS position, coin_id, coin_name, close, daily_return
FROM ranked LEFT JOIN dim_coin USING (coin_id) WHERE position <= 5
