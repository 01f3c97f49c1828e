WITH events AS (
    SELECT *, if(is_after, [account_id, hero_id, leaver_status, gold_per_min, xp_per_min], NULL)
              AS state
    FROM row_images WHERE match_id IS NOT NULL AND player_slot IS NOT NULL
    QUALIFY is_after = max(is_after) OVER (PARTITION BY match_id, player_slot, msg_offset)
), steps AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY match_id, player_slot ORDER BY msg_offset)
)
SELECT match_id, player_slot, CAST(count(state) OVER seat AS INT) AS version,
       account_id, hero_id, leaver_status, gold_per_min, xp_per_min,
       msg_offset AS from_offset, lead(msg_offset) OVER seat AS to_offset,
       msg_time AS valid_from, lead(msg_time) OVER seat AS valid_to
FROM steps
WINDOW seat AS (PARTITION BY match_id, player_slot ORDER BY msg_offset)
QUALIFY is_after
