SELECT coin_id, coin_name, max(quoted_at) AS last_quoted_at,
       (SELECT epoch_ms(max(quoted_at)) FROM quotes) - epoch_ms(max(quoted_at)) AS silent_ms
FROM dim_coin LEFT JOIN quotes USING (coin_id)
GROUP BY coin_id, coin_name HAVING last_quoted_at IS NULL OR max(quoted_at) < (SELECT max(quoted_at) FROM quotes) - INTERVAL 24 HOURS
