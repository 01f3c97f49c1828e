SELECT * EXCLUDE (fetch_id, fetched_at, player_index, details) FROM fetched_players
