WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT fact_id, coin_id, quoted_at, price, row_number() OVER series AS n,
           pow(0.5, (epoch_ms(quoted_at) - epoch_ms(lag(quoted_at) OVER series)) / 86400000) AS w
    FROM quotes WINDOW series AS (PARTITION BY coin_id ORDER BY quoted_at, fact_id)
),
walk(coin_id, n, ema) AS (
    SELECT coin_id, n, price FROM numbered WHERE n = 1
    UNION ALL
    SELECT walk.coin_id, numbered.n, w * ema + (1 - w) * price
    FROM walk JOIN numbered ON numbered.coin_id = walk.coin_id AND numbered.n = walk.n + 1
)
SELECT fact_id, coin_id, quoted_at, price, ema FROM numbered JOIN walk USING (coin_id, n)
