WITH teams AS (
    SELECT match_id, won,
           CAST(count(DISTINCT player_slot) FILTER (WHERE leaver_status >= 2) AS INT) AS leavers
    FROM decided_seats GROUP BY ALL
)
SELECT own.leavers AS own_leavers, enemy.leavers AS enemy_leavers, count(*) AS sides,
       count(*) FILTER (WHERE own.won) AS wins, avg(CAST(own.won AS INT)) AS win_rate
FROM teams AS own JOIN teams AS enemy USING (match_id)
WHERE own.won <> enemy.won
GROUP BY ALL
