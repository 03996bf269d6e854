-- The spelling of the further values is open, so this gives the whole message to compare them with.
SELECT msg_partition, ingest_seq AS msg_offset, name AS coin_name,
       upper(regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g')) AS symbol, price, market_cap AS market_cap_usd,
       volume AS volume_24h_usd, circulating_supply, timestamp,
       coalesce((SELECT string_agg(member.key, ',' ORDER BY member.key) FROM json_each(doc) AS member
                 WHERE member.type <> 'NULL' AND lower(member.key) NOT IN (
                     'name', 'symbol', 'price', 'market_cap', 'volume', 'circulating_supply', 'timestamp',
                     'coin_name', 'market_cap_usd', 'volume_24h_usd', 'processed_at', 'source', 'currency',
                     'ingest_seq', 'ingest_ts', 'msg_partition', 'msg_offset', 'symbol_key')), '') AS further_fields,
       text AS message
FROM landed WHERE name IS NOT NULL AND symbol IS NOT NULL AND price > 0
