WITH series AS (
    SELECT coin_id, quoted_at, price, row_number() OVER so_far AS n, max(price) OVER so_far AS peak, 1 - price / peak AS drawdown
    FROM quotes WINDOW so_far AS (PARTITION BY coin_id ORDER BY quoted_at, fact_id)
),
troughs AS (
    SELECT * FROM series WHERE price < peak QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY drawdown DESC, n) = 1
)
SELECT coin_id, coalesce(t.drawdown, 0) AS max_drawdown, min(s.quoted_at) FILTER (s.price = t.peak) AS peak_at, t.peak AS peak_price,
       t.quoted_at AS trough_at, t.price AS trough_price, min(s.quoted_at) FILTER (s.n > t.n AND s.price >= t.peak) AS recovered_at
FROM series s LEFT JOIN troughs t USING (coin_id) GROUP BY coin_id, t.drawdown, t.peak, t.quoted_at, t.price
