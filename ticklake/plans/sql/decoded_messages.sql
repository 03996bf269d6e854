SELECT * EXCLUDE (doc, text), CASE WHEN is_corrupt THEN text END AS corrupt_text FROM landed
