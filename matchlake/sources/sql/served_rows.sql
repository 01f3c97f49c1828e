-- Served rows from each of three origins, with a number that rises in their order of arrival.
SELECT origin, arrival, account_id,
       labels[backpack_0] AS backpack_0, labels[backpack_1] AS backpack_1,
       labels[backpack_2] AS backpack_2, cluster, duration, gold_per_min, hero,
       labels[item_0] AS item_0, labels[item_1] AS item_1, labels[item_2] AS item_2,
       labels[item_3] AS item_3, labels[item_4] AS item_4, labels[item_5] AS item_5,
       labels[item_neutral] AS item_neutral, leaver_status, lobby_type, match_id, player_slot,
       CASE WHEN player_slot < 10 THEN coalesce(radiant_win, false)
            WHEN player_slot > 10 THEN NOT coalesce(radiant_win, false) END AS win,
       epoch_ms(start_time * 1000) AS start_time, xp_per_min
FROM (
    SELECT *, (SELECT map(list(id), list(localized_name)) FROM item_catalog) AS labels
    FROM (
        SELECT 'topic' AS origin, msg_offset AS arrival, new.* FROM changes WHERE new IS NOT NULL
        UNION ALL BY NAME
        SELECT 'export' AS origin, * FROM match_data
        UNION ALL BY NAME
        SELECT 'documents' AS origin,
               row_number() OVER (ORDER BY fetched_at, fetch_id, player_index) AS arrival, *
        FROM fetched_players
    )
)
LEFT JOIN hero_labels USING (hero_id)
