SELECT * EXCLUDE (api_id, is_corrupt) FROM element_ticks
