WITH members AS (
    SELECT broker_ts, member.key AS field, member.type AS kind
    FROM messages, json_each(doc) member
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, member.key ORDER BY member.id DESC) = 1
)
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       field IN ('name', 'symbol', 'price', 'market_cap', 'volume', 'circulating_supply', 'timestamp') AS is_expected
FROM members GROUP BY ALL
