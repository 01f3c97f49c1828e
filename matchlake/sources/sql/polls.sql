-- Every poll with its listed matches, null if the body is unreadable.
SELECT poll_id, polled_at,
       json_transform(CASE WHEN json_valid(body) THEN body -> '$.result.matches' END, '[{
           "match_id": "BIGINT", "match_seq_num": "BIGINT", "start_time": "BIGINT",
           "lobby_type": "INT",
           "players": [{"account_id": "BIGINT", "player_slot": "INT", "hero_id": "BIGINT"}]
       }]') AS matches
FROM match_listings
