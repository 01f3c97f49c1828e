-- The day table after loading every document.
SELECT match_id, account_id, duration, year, month, day, hero,
       list_sort(array(
           SELECT DISTINCT replace(name, 'item_', '') FROM item_catalog
           WHERE id IN (item_0, item_1, item_2, item_3, item_4, item_5,
                        backpack_0, backpack_1, backpack_2, item_neutral)
       )) AS items,
       xp_per_min, gold_per_min,
       CASE WHEN player_slot < 10 THEN radiant_win
            WHEN player_slot > 10 THEN NOT radiant_win END AS win
FROM day_winners LEFT JOIN hero_labels USING (hero_id)
