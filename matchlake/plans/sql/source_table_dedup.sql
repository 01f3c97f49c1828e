SELECT * EXCLUDE (copies), CAST(sum(copies) OVER seat AS BIGINT) AS stored_rows,
       count(*) OVER seat AS versions
FROM (SELECT *, count(*) AS copies FROM match_data GROUP BY ALL)
WHERE match_id IS NOT NULL AND player_slot IS NOT NULL
WINDOW seat AS (PARTITION BY match_id, player_slot)
QUALIFY row_number() OVER (
    PARTITION BY match_id, player_slot
    ORDER BY copies DESC, account_id DESC, hero_id DESC,
             item_0 DESC, item_1 DESC, item_2 DESC, item_3 DESC, item_4 DESC, item_5 DESC,
             backpack_0 DESC, backpack_1 DESC, backpack_2 DESC, item_neutral DESC,
             leaver_status DESC, gold_per_min DESC, xp_per_min DESC, radiant_win DESC,
             duration DESC, start_time DESC, cluster DESC, lobby_type DESC
) = 1
