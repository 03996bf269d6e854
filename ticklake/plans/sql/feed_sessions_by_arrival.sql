SELECT * FROM feed_sessions
