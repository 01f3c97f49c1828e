-- The distinct source rows, with their result, their ten item slots and their build.
SELECT *,
       CASE WHEN player_slot < 10 THEN radiant_win
            WHEN player_slot > 10 THEN NOT radiant_win END AS win,
       [item_0, item_1, item_2, item_3, item_4, item_5,
        backpack_0, backpack_1, backpack_2, item_neutral] AS slots,
       list_sort(list_distinct([id FOR id IN slots[1:6] IF id > 0])) AS build,
       row_number() OVER () AS row_id
FROM (SELECT DISTINCT * FROM match_data)
