WITH before AS (
    SELECT *, coalesce(regexp_matches(timestamp, '^2026-04-2[4-8]'), false) AS is_rebuilt FROM fact_market_metrics
),
replaced AS (
    SELECT * EXCLUDE (is_rebuilt) FROM before WHERE is_rebuilt
),
rebuilt AS (
    SELECT * FROM silver_facts
    WHERE regexp_matches(timestamp, '^2026-04-2[4-8]') AND fact_id NOT IN (SELECT fact_id FROM before WHERE NOT is_rebuilt)
)
SELECT fact_id, CASE WHEN fact_id IN (SELECT fact_id FROM replaced) THEN 'update' ELSE 'insert' END AS change,
       * EXCLUDE (fact_id)
FROM (SELECT * FROM rebuilt EXCEPT SELECT * FROM replaced)
UNION ALL
SELECT fact_id, 'delete' AS change, * EXCLUDE (fact_id) FROM replaced ANTI JOIN rebuilt USING (fact_id)
