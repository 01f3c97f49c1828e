WITH upgrades AS (
    SELECT fetch_id, player_index, hero_id,
           unnest(json_transform(details -> 'ability_upgrades',
                                 '[{"ability": "INT", "level": "INT"}]')) AS step
    FROM newest_players WHERE hero_id > 0
), openings AS (
    SELECT hero_id,
           array_to_string(list(step.ability ORDER BY step.level, step.ability)[1:4], ',')
               AS opening
    FROM upgrades WHERE step.ability IS NOT NULL AND step.level IS NOT NULL
    GROUP BY fetch_id, player_index, hero_id HAVING count(*) >= 4
)
SELECT hero_id,
       CAST(row_number() OVER (PARTITION BY hero_id ORDER BY count(*) DESC, opening) AS INT)
           AS place,
       opening, count(*) AS games, count(*) / sum(count(*)) OVER (PARTITION BY hero_id) AS share
FROM openings
GROUP BY hero_id, opening
QUALIFY place <= 3
