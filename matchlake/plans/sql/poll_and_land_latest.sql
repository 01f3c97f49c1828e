SELECT poll_id, players.* EXCLUDE (fetched_at, details)
FROM (
    SELECT poll_id, fetch_id
    FROM (SELECT poll_id, polled_at, max(match_id) AS latest FROM listed_entries GROUP BY ALL)
    JOIN fetches ON requested_match_id = latest AND fetched_at >= polled_at AND len(players) > 0
    QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY fetched_at, fetch_id) = 1
)
JOIN fetched_players AS players USING (fetch_id)
