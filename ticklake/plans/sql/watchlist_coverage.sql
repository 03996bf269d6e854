WITH asked AS (SELECT DISTINCT response_id, unnest(requested_ids) AS api_id FROM responses)
SELECT api_id, count(DISTINCT asked.response_id) AS requested, count(DISTINCT elements.response_id) AS answered,
       count(DISTINCT elements.response_id) FILTER (current_price > 0) AS priced, max(fetched_at) AS last_answered_at
FROM (SELECT DISTINCT api_id FROM watchlist WHERE api_id IS NOT NULL)
LEFT JOIN asked USING (api_id) LEFT JOIN elements USING (api_id, response_id)
GROUP BY api_id
