SELECT name, symbol, price, market_cap, volume, circulating_supply, timestamp FROM published
