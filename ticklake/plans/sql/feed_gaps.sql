SELECT coin_id, lag(quoted_at) OVER (PARTITION BY coin_id ORDER BY quoted_at) AS gap_start, quoted_at AS gap_end,
       epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms
FROM quotes QUALIFY gap_ms > 86400000
