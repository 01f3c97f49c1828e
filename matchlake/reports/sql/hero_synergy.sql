WITH rated AS (
    SELECT *, avg(CAST(won AS INT)) OVER (PARTITION BY hero_id) AS own_rate FROM team_heroes
)
SELECT a.hero_id AS hero_a, b.hero_id AS hero_b, count(*) AS games,
       count(*) FILTER (WHERE won) AS wins, avg(CAST(won AS INT)) AS win_rate,
       min(a.own_rate + b.own_rate) / 2 AS expected_rate
FROM rated AS a JOIN rated AS b USING (match_id, won)
WHERE a.hero_id < b.hero_id
GROUP BY ALL
