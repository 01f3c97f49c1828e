SELECT match_id, CAST(count(*) AS INT) AS slots, count(*) = 10 AS complete,
       coalesce(list(hero_id ORDER BY player_slot)
                FILTER (WHERE player_slot < 10 AND hero_id IS NOT NULL), []) AS radiant_heroes,
       coalesce(list(hero_id ORDER BY player_slot)
                FILTER (WHERE player_slot > 10 AND hero_id IS NOT NULL), []) AS dire_heroes,
       min(msg_offset) AS first_offset,
       CASE WHEN count(*) = 10 THEN max(msg_offset) END AS completed_offset
FROM (
    SELECT * FROM after_rows
    WHERE op IN ('c', 'r') AND match_id IS NOT NULL
      AND (player_slot BETWEEN 0 AND 4 OR player_slot BETWEEN 128 AND 132)
    QUALIFY row_number() OVER (PARTITION BY match_id, player_slot ORDER BY msg_offset) = 1
)
GROUP BY match_id
