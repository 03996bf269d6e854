SELECT *, '2026-05-05T00:00:00.000000Z' AS processed_at, 'coingecko' AS source, 'USD' AS currency FROM bronze
