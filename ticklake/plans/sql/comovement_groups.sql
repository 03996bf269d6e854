WITH RECURSIVE links AS MATERIALIZED (SELECT coin_id, peer_id FROM correlations WHERE correlation >= 0.8),
reach(coin_id, other) AS (
    SELECT DISTINCT coin_id, coin_id FROM log_returns
    UNION
    SELECT reach.coin_id, links.peer_id FROM reach JOIN links ON links.coin_id = reach.other
)
SELECT coin_id, min(other) AS group_id, count(*) AS group_coins FROM reach GROUP BY coin_id
