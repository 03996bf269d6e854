SELECT * RENAME (name AS coin_name, market_cap AS market_cap_usd, volume AS volume_24h_usd) FROM bronze
