SELECT match_id, min(polled_at) AS first_listed, max(polled_at) AS last_listed,
       count(DISTINCT poll_id) AS polls,
       (SELECT count(*) FROM match_documents WHERE requested_match_id = match_id) AS failed_fetches
FROM listed_entries
ANTI JOIN (
    SELECT match_id FROM match_data
    UNION SELECT match_id FROM after_rows
    UNION SELECT match_id FROM fetched_players
) USING (match_id)
GROUP BY match_id
