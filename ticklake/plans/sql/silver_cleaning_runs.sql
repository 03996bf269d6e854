SELECT processed_at, count(*) AS row_count, min(ingest_ts) AS first_arrival, max(ingest_ts) AS last_arrival,
       count(*) FILTER (copy = 1) AS new_messages
FROM (SELECT *, row_number() OVER (PARTITION BY ingest_seq ORDER BY processed_at) AS copy FROM silver)
GROUP BY processed_at
