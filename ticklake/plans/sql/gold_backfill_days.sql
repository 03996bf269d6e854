WITH kept AS (
    SELECT * FROM fact_market_metrics WHERE timestamp IS NULL OR NOT regexp_matches(timestamp, '^2026-04-2[4-8]')
)
SELECT * FROM kept
UNION ALL
SELECT * FROM silver_facts ANTI JOIN kept USING (fact_id) WHERE regexp_matches(timestamp, '^2026-04-2[4-8]')
