SELECT * FROM elements WHERE is_corrupt OR api_id IN (SELECT api_id FROM watchlist)
