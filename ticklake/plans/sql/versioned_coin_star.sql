WITH ticks AS (
    SELECT * REPLACE (regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g') AS symbol),
           row_number() OVER (PARTITION BY api_id ORDER BY fetched_at, response_id, position) AS turn
    FROM element_ticks WHERE api_id IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL AND price > 0
),
marked AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER coin OR symbol IS DISTINCT FROM lag(symbol) OVER coin AS is_start
    FROM ticks WINDOW coin AS (PARTITION BY api_id ORDER BY turn)
),
numbered AS (
    SELECT *, (sum(is_start::INTEGER) OVER (PARTITION BY api_id ORDER BY turn))::INTEGER AS version FROM marked
),
versions AS (
    SELECT api_id, version, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY api_id ORDER BY version) AS valid_to
    FROM numbered WHERE is_start
)
SELECT api_id, timestamp, price, market_cap AS market_cap_usd, volume AS volume_24h_usd, circulating_supply,
       version, name AS coin_name, symbol, valid_from, valid_to
FROM numbered JOIN versions USING (api_id, version)
QUALIFY row_number() OVER (PARTITION BY api_id, timestamp ORDER BY turn) = 1
