SELECT item_id, localized_name AS item,
       count(*) FILTER (WHERE slot < 6) AS main_copies,
       count(*) FILTER (WHERE slot IN (6, 7, 8)) AS backpack_copies,
       count(*) FILTER (WHERE slot = 9) AS neutral_copies,
       count(DISTINCT row_id) AS holders,
       count(DISTINCT row_id) FILTER (WHERE win IS NOT NULL) AS decided,
       count(DISTINCT row_id) FILTER (WHERE win) AS wins,
       wins / nullif(decided, 0) AS win_rate
FROM (SELECT row_id, win, unnest(slots) AS item_id, unnest(range(10)) AS slot FROM unique_rows)
LEFT JOIN item_catalog ON id = item_id
WHERE item_id > 0
GROUP BY item_id, localized_name
