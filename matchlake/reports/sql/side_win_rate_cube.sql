SELECT ['both', 'cluster', 'lobby_type', 'all'][grouping(cluster, lobby_type) + 1] AS level,
       cluster, lobby_type, count(*) AS matches, count(radiant_win) AS decided,
       count(*) FILTER (WHERE radiant_win) AS radiant_wins,
       avg(CAST(radiant_win AS INT)) AS radiant_rate, avg(duration) AS avg_duration
FROM (
    SELECT min(cluster) AS cluster, min(lobby_type) AS lobby_type, min(duration) AS duration,
           min(radiant_win) AS radiant_win
    FROM match_data WHERE match_id IS NOT NULL GROUP BY match_id
)
GROUP BY CUBE (cluster, lobby_type)
