-- One source row per player of every document, with the player's whole JSON as details.
SELECT fetch_id, fetched_at, CAST(player_index AS INT) AS player_index, details, player.*,
       radiant_win, duration, start_time, match_id, cluster, lobby_type
FROM (
    SELECT *, json_transform(details, '{
        "account_id": "BIGINT", "player_slot": "INT", "hero_id": "BIGINT",
        "item_0": "BIGINT", "item_1": "BIGINT", "item_2": "BIGINT",
        "item_3": "BIGINT", "item_4": "BIGINT", "item_5": "BIGINT",
        "backpack_0": "BIGINT", "backpack_1": "BIGINT", "backpack_2": "BIGINT",
        "item_neutral": "BIGINT", "leaver_status": "INT", "gold_per_min": "INT", "xp_per_min": "INT"
    }') AS player
    FROM (
        SELECT *, unnest(players) AS details, unnest(range(len(players))) AS player_index
        FROM fetches
    )
)
