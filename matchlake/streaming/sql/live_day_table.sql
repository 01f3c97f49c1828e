SELECT year, month, day, count(*) AS player_rows, count(DISTINCT match_id) AS matches,
       count(*) FILTER (WHERE win) AS wins, count(hero) AS named_heroes,
       CAST(sum(len(items)) AS BIGINT) AS set_items
FROM day_table
GROUP BY ALL
