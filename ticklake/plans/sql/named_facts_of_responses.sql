-- What the whole flow stores, apart from the time of the cleaning run.
WITH ticks AS (
    SELECT *, regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g') AS coin_id
    FROM published WHERE name IS NOT NULL AND symbol IS NOT NULL AND price > 0
)
SELECT sha256(coin_id || coalesce('-' || timestamp, '')) AS fact_id, coin_id, timestamp, price,
       market_cap AS market_cap_usd, volume AS volume_24h_usd, circulating_supply,
       first_value(name) OVER (PARTITION BY coin_id ORDER BY fetched_at, response_id, position) AS coin_name
FROM ticks QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY fetched_at, response_id, position) = 1
