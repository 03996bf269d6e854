WITH ages AS (
    SELECT try_cast(processed_at AS TIMESTAMP) AS cleaned_at, (epoch_us(cleaned_at) - epoch_us(quoted_at)) / 1e6 AS age
    FROM timed_facts WHERE ends_with(processed_at, 'Z')
)
SELECT cleaned_at::DATE AS day, count(*) AS facts, count(*) FILTER (age > 7200) AS over_target, max(age) AS max_age,
       median(age) AS median_age, quantile_cont(age, 0.95) AS p95_age
FROM ages WHERE cleaned_at IS NOT NULL GROUP BY day
