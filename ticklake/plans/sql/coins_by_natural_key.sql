SELECT * REPLACE (symbol AS coin_id) FROM dim_coin
