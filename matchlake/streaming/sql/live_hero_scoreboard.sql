SELECT hero_id, count(*) AS picks,
       count(*) FILTER (WHERE if(radiant_win, player_slot < 10, player_slot > 10)) AS wins,
       avg(gold_per_min) AS avg_gold_per_min
FROM (
    SELECT * FROM row_images WHERE match_id IS NOT NULL AND player_slot IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, player_slot
                               ORDER BY msg_offset DESC, is_after DESC) = 1
)
WHERE is_after AND hero_id IS NOT NULL
GROUP BY hero_id
