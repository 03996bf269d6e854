SELECT *, symbol AS coin_id FROM silver WHERE symbol IN (SELECT symbol FROM dim_coin)
