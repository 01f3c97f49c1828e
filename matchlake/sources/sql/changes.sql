-- Every message with its envelope unpacked.
SELECT msg_offset, msg_time, msg_value, readable,
       payload ->> 'op' AS op,
       CAST(payload ->> 'ts_ms' AS BIGINT) AS sent_ms,
       CAST(payload ->> '$.source.ts_ms' AS BIGINT) AS committed_ms,
       payload ->> '$.source.file' AS log_file,
       CAST(payload ->> '$.source.pos' AS BIGINT) AS log_pos,
       CAST(payload ->> '$.source.row' AS INT) AS log_row,
       payload ->> '$.source.snapshot' AS snapshot,
       images[1] AS old, images[2] AS new
FROM (
    SELECT *, [
        CASE WHEN json_type(image) = 'OBJECT' THEN json_transform(image, '{
            "account_id": "BIGINT", "player_slot": "INT", "hero_id": "BIGINT",
            "item_0": "BIGINT", "item_1": "BIGINT", "item_2": "BIGINT",
            "item_3": "BIGINT", "item_4": "BIGINT", "item_5": "BIGINT",
            "backpack_0": "BIGINT", "backpack_1": "BIGINT", "backpack_2": "BIGINT",
            "item_neutral": "BIGINT", "leaver_status": "INT", "gold_per_min": "INT",
            "xp_per_min": "INT", "radiant_win": "BOOLEAN", "duration": "INT",
            "start_time": "BIGINT", "match_id": "BIGINT", "cluster": "INT", "lobby_type": "INT"
        }') END
        FOR image IN [(payload -> 'before'), (payload -> 'after')]
    ] AS images
    FROM (SELECT *, doc IS NOT NULL AS readable, doc -> 'payload' AS payload FROM message_json)
)
