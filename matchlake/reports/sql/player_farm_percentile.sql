SELECT *, count(*) OVER (PARTITION BY hero_id, lobby_type) AS peers,
       cume_dist() OVER (PARTITION BY hero_id, lobby_type ORDER BY gold_per_min) AS percentile
FROM (SELECT DISTINCT match_id, player_slot, hero_id, lobby_type, gold_per_min FROM match_data)
WHERE COLUMNS(*) IS NOT NULL AND hero_id > 0
