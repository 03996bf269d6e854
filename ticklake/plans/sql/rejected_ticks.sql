SELECT *, concat_ws(',', CASE WHEN name IS NULL THEN 'null_name' END, CASE WHEN symbol IS NULL THEN 'null_symbol' END,
                    CASE WHEN price IS NULL THEN 'null_price' END, CASE WHEN price <= 0 THEN 'nonpositive_price' END) AS reasons
FROM bronze WHERE name IS NULL OR symbol IS NULL OR price IS NULL OR price <= 0
