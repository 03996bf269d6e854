SELECT * FROM bronze WHERE name IS NOT NULL AND symbol IS NOT NULL AND price > 0
