SELECT silver_facts.*, coin_name, source, currency, created_at FROM silver_facts JOIN silver_coins USING (coin_id)
