SELECT match_id, account_id, duration, CAST(year(started) AS INT) AS year,
       CAST(month(started) AS INT) AS month, CAST(day(started) AS INT) AS day,
       replace(name, 'npc_hero_', '') AS hero,
       [replace(names[item], 'item_', '') FOR item IN [
           item_0, item_1, item_2, item_3, item_4, item_5,
           backpack_0, backpack_1, backpack_2, item_neutral
       ]] AS items,
       xp_per_min, gold_per_min,
       CASE WHEN player_slot < 10 THEN radiant_win
            WHEN player_slot > 10 THEN NOT radiant_win END AS win
FROM (
    SELECT *, epoch_ms(start_time * 1000) AS started,
           (SELECT map(list(id), list(name)) FROM pulled_entries WHERE kind = 'items') AS names
    FROM fetched_players
)
LEFT JOIN pulled_entries ON kind = 'heroes' AND id = hero_id
