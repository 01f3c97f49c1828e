SELECT *, wins / games AS win_rate,
       sum(wins) OVER (PARTITION BY hero_id) / sum(games) OVER (PARTITION BY hero_id)
           AS hero_win_rate
FROM (
    SELECT hero_id, least(duration // 600 * 10, 60) AS from_minute,
           count(*) AS games, count(*) FILTER (WHERE win) AS wins
    FROM unique_rows WHERE hero_id > 0 AND win IS NOT NULL AND duration >= 0
    GROUP BY ALL
)
