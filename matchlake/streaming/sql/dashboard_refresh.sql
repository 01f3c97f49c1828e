SELECT cell[1] AS panel, cell[2] AS label, count(*) AS player_rows,
       count(*) FILTER (WHERE win) AS wins, avg(CAST(win AS INT)) AS win_rate,
       avg(gold_per_min) AS avg_gold_per_min, avg(xp_per_min) AS avg_xp_per_min
FROM (
    SELECT *, unnest([
        ['overall', 'all players'],
        ['hero', hero],
        ['side', CASE WHEN player_slot < 10 THEN 'radiant' WHEN player_slot > 10 THEN 'dire' END],
        ['lobby', CASE lobby_type WHEN 4 THEN 'against bots' WHEN 8 THEN 'one against one'
                                  WHEN 12 THEN 'custom' ELSE 'type ' || lobby_type END],
        ['cluster', CAST(cluster AS VARCHAR)],
        ['conduct', CASE WHEN leaver_status = 0 THEN 'stayed'
                         WHEN leaver_status = 1 THEN 'briefly away'
                         WHEN leaver_status > 1 THEN 'abandoned' END],
        ['length', 'from ' || if(duration > 3600, 60, duration // 600 * 10) || ' minutes'],
        ['start_hour', strftime(start_time, '%Y-%m-%d %H:00')]
    ] || [['item', item] FOR item IN list_distinct([
        item_0, item_1, item_2, item_3, item_4, item_5,
        backpack_0, backpack_1, backpack_2, item_neutral
    ])]) AS cell
    FROM served_rows WHERE origin = 'topic'
)
GROUP BY ALL
