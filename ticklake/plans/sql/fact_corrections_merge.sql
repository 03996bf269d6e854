WITH latest AS (
    SELECT * FROM keyed_silver
    QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY ingest_ts DESC, ingest_seq DESC, processed_at DESC) = 1
),
updated AS (
    SELECT fact_id, stored.coin_id, stored.timestamp, latest.price, latest.market_cap_usd, latest.volume_24h_usd,
           latest.circulating_supply, latest.processed_at
    FROM fact_market_metrics stored JOIN latest USING (fact_id)
    WHERE stored.price IS DISTINCT FROM latest.price
       OR stored.market_cap_usd IS DISTINCT FROM latest.market_cap_usd
       OR stored.volume_24h_usd IS DISTINCT FROM latest.volume_24h_usd
       OR stored.circulating_supply IS DISTINCT FROM latest.circulating_supply
)
SELECT *, 'updated' AS action FROM updated
UNION ALL
SELECT *, 'unchanged' FROM fact_market_metrics ANTI JOIN updated USING (fact_id)
UNION ALL
SELECT fact_id, symbol, timestamp, price, market_cap_usd, volume_24h_usd, circulating_supply, processed_at, 'inserted'
FROM latest ANTI JOIN fact_market_metrics USING (fact_id)
