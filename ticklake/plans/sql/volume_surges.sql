WITH volumes AS (SELECT * FROM closes WHERE isfinite(volume_24h_usd) AND volume_24h_usd > 0)
SELECT a.coin_id, a.day, a.volume_24h_usd, median(b.volume_24h_usd) AS usual_volume, a.volume_24h_usd / usual_volume AS multiple
FROM volumes a JOIN volumes b ON a.coin_id = b.coin_id AND b.day BETWEEN a.day - 14 AND a.day - 1
GROUP BY 1, 2, 3 HAVING count(*) >= 5 AND multiple >= 3
