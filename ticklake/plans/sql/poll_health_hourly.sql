SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (http_status = 200 AND items IS NULL) AS malformed,
       count(*) FILTER (http_status = 200 AND len(items) = 0) AS empty,
       count(*) FILTER (http_status = 200 AND len(items) > 0) AS ok,
       count(*) FILTER (http_status = 429) AS rate_limited,
       coalesce(sum(len(items)) FILTER (http_status = 200), 0)::BIGINT AS elements
FROM responses GROUP BY 1
