SELECT coin_id, quoted_at, count(*) AS facts, first(fact_id ORDER BY processed_at, fact_id) AS first_fact_id,
       count(DISTINCT price) > 1 AS prices_differ
FROM timed_facts GROUP BY coin_id, quoted_at HAVING facts > 1
