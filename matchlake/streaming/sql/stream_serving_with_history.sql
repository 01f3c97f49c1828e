SELECT * EXCLUDE (origin, arrival) REPLACE (strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time)
FROM served_rows
WHERE origin IN ('topic', 'export') AND match_id IS NOT NULL AND hero IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY match_id, hero
    ORDER BY start_time DESC, arrival DESC, account_id DESC,
             backpack_0 DESC, backpack_1 DESC, backpack_2 DESC, cluster DESC, duration DESC,
             gold_per_min DESC, item_0 DESC, item_1 DESC, item_2 DESC, item_3 DESC, item_4 DESC,
             item_5 DESC, item_neutral DESC, leaver_status DESC, lobby_type DESC,
             player_slot DESC, win DESC, xp_per_min DESC
) = 1
