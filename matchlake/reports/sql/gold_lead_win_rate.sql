SELECT CAST(floor(lead / 200) * 200 AS BIGINT) AS lead_from, count(*) AS matches,
       count(*) FILTER (WHERE result) AS radiant_wins, avg(CAST(result AS INT)) AS radiant_rate
FROM (
    SELECT sum(if(player_slot < 10, gold_per_min, -gold_per_min)) AS lead,
           bool_or(radiant_win) AS result
    FROM (SELECT DISTINCT match_id, player_slot, gold_per_min, radiant_win FROM match_data)
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY match_id
    HAVING list_sort(list(player_slot)) = [0, 1, 2, 3, 4, 128, 129, 130, 131, 132]
       AND count(DISTINCT radiant_win) = 1
)
GROUP BY ALL
