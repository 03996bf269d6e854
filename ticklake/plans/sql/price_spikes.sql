SELECT fact_id, coin_id, quoted_at, price, median(price) OVER nearby AS neighbour_median, price / neighbour_median AS ratio
FROM quotes
WINDOW nearby AS (PARTITION BY coin_id ORDER BY quoted_at, fact_id ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY count(price) OVER nearby >= 4 AND (ratio > 1.5 OR ratio < 1 / 1.5)
