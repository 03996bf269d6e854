SELECT coin_id, day, close, previous_close, close / previous_close - 1 AS daily_return FROM close_pairs
