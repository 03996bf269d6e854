SELECT ticker, api_id, count(*) AS entries, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(*) OVER (PARTITION BY ticker) AS coins_on_ticker
FROM ticker_entries GROUP BY ticker, api_id QUALIFY coins_on_ticker > 1
