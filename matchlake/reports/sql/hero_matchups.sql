SELECT own.hero_id, enemy.hero_id AS enemy_id, count(*) FILTER (WHERE own.won) AS wins,
       count(*) FILTER (WHERE enemy.won) AS losses, avg(CAST(own.won AS INT)) AS win_rate
FROM team_heroes AS own JOIN team_heroes AS enemy USING (match_id)
WHERE own.won <> enemy.won AND own.hero_id <> enemy.hero_id
GROUP BY ALL
