WITH base AS (
    SELECT quoted_at, last(price ORDER BY fact_id) AS price FROM quotes WHERE coin_id = 'QVX' GROUP BY quoted_at
)
SELECT fact_id, coin_id, q.quoted_at, q.price,
       CASE WHEN q.quoted_at <= base.quoted_at + INTERVAL 1 HOUR THEN base.quoted_at END AS base_quoted_at,
       CASE WHEN q.quoted_at <= base.quoted_at + INTERVAL 1 HOUR THEN base.price END AS base_price, q.price / base_price AS rate
FROM quotes q ASOF LEFT JOIN base ON q.quoted_at >= base.quoted_at WHERE coin_id <> 'QVX'
