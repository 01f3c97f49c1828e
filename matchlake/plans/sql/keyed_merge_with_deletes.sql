SELECT * EXCLUDE (msg_offset, msg_time, is_after), msg_offset AS last_offset
FROM (SELECT * FROM match_data UNION ALL BY NAME SELECT * FROM row_images) AS candidate
WHERE match_id IS NOT NULL AND hero_id IS NOT NULL
QUALIFY is_after IS NOT FALSE AND row_number() OVER (
    PARTITION BY match_id, hero_id
    ORDER BY msg_offset DESC, is_after DESC, account_id DESC, player_slot DESC,
             item_0 DESC, item_1 DESC, item_2 DESC, item_3 DESC, item_4 DESC, item_5 DESC,
             backpack_0 DESC, backpack_1 DESC, backpack_2 DESC, item_neutral DESC,
             leaver_status DESC, gold_per_min DESC, xp_per_min DESC, radiant_win DESC,
             duration DESC, start_time DESC, cluster DESC, lobby_type DESC
) = 1
