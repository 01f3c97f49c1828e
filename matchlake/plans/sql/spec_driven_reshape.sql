SELECT * EXCLUDE (fetched_at, details) FROM fetched_players
