SELECT account_id, account_id = 4294967295 AS anonymous, count(*) AS games, count(win) AS decided,
       count(*) FILTER (WHERE win) AS wins, avg(CAST(win AS INT)) AS win_rate,
       count(*) FILTER (WHERE leaver_status >= 2) AS abandons,
       count(DISTINCT hero_id) FILTER (WHERE hero_id > 0) AS heroes,
       first(hero_id ORDER BY hero_rows DESC, hero_id) FILTER (WHERE hero_id > 0) AS top_hero_id,
       min(start_time) AS first_start, max(start_time) AS last_start,
       median(CAST(gold_per_min AS DOUBLE)) AS median_gold
FROM (SELECT *, count(*) OVER (PARTITION BY account_id, hero_id) AS hero_rows FROM unique_rows)
WHERE account_id IS NOT NULL
GROUP BY account_id
