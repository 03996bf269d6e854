WITH RECURSIVE uses AS (SELECT DISTINCT ticker, api_id FROM ticker_entries),
links AS (SELECT DISTINCT a.api_id, b.api_id AS other FROM uses a JOIN uses b USING (ticker)),
reach(api_id, other) AS (
    SELECT * FROM links
    UNION
    SELECT reach.api_id, links.other FROM reach JOIN links ON links.api_id = reach.other
)
SELECT reach.api_id, min(other) AS group_id, count(DISTINCT other) AS group_coins, count(DISTINCT ticker) AS group_tickers
FROM reach JOIN uses ON uses.api_id = reach.other GROUP BY 1
