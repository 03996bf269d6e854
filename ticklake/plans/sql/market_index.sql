WITH days AS (
    SELECT day, count(weight) AS members, sum(weight * (close / previous_close - 1)) / sum(weight) AS index_return
    FROM (SELECT *, CASE WHEN isfinite(previous_cap) AND previous_cap > 0 THEN previous_cap END AS weight FROM close_pairs)
    GROUP BY day
)
SELECT *, 1000 * product(1 + coalesce(index_return, 0)) OVER (ORDER BY day) AS index_level FROM days
