SELECT coin_id, (row_number() OVER (PARTITION BY coin_id ORDER BY round(correlation, 9) DESC, peer_id))::INTEGER AS position,
       peer_id, shared_days, correlation
FROM correlations QUALIFY position <= 3
