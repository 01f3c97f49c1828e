SELECT hero_id, count(*) AS games, CAST(sum(k) AS BIGINT) AS kills,
       CAST(sum(d) AS BIGINT) AS deaths, CAST(sum(a) AS BIGINT) AS assists,
       (kills + assists) / coalesce(nullif(deaths, 0), 1) AS kda,
       60 * sum(if(duration > 0, damage, NULL))
          / sum(if(duration > 0 AND damage IS NOT NULL, duration, NULL)) AS damage_per_min
FROM (
    SELECT hero_id, duration, CAST(details ->> 'kills' AS INT) AS k,
           CAST(details ->> 'deaths' AS INT) AS d, CAST(details ->> 'assists' AS INT) AS a,
           CAST(details ->> 'hero_damage' AS INT) AS damage
    FROM newest_players
)
WHERE hero_id > 0 AND k IS NOT NULL AND d IS NOT NULL AND a IS NOT NULL
GROUP BY hero_id
