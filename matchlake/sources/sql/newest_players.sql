-- The players of each match's newest document.
SELECT * FROM fetched_players WHERE match_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
