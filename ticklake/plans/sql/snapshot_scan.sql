SELECT * EXCLUDE (fetched_at) FROM elements
