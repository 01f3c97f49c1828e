SELECT match_id, CAST(player_index AS INT) AS player_index, player.*,
       match_seq_num, start_time, lobby_type, poll_id
FROM (
    SELECT *, unnest(if(len(players) > 0, players, [NULL])) AS player,
           unnest(range(len(players))) AS player_index
    FROM listed_entries WHERE age = 1
)
