SELECT CASE WHEN player_slot < 10 THEN coalesce(radiant_win, false)
            WHEN player_slot > 10 THEN NOT coalesce(radiant_win, false) END AS stream_win,
       CASE WHEN player_slot < 10 THEN radiant_win
            WHEN player_slot > 10 THEN NOT radiant_win END AS batch_win,
       CAST(details ->> '$.custom_game.winner' AS BOOLEAN) AS reported_win,
       count(*) AS players, count(DISTINCT fetch_id) AS documents
FROM fetched_players
GROUP BY ALL
