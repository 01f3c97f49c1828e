WITH matches AS (
    SELECT min(cluster) AS cluster, min(start_time) AS began, began + min(duration) AS ended
    FROM match_data WHERE match_id IS NOT NULL GROUP BY match_id
    HAVING min(cluster) IS NOT NULL AND ended > began
), starts AS (
    SELECT cluster, epoch_ms(began * 1000) AS moment,
           (SELECT count(*) FROM matches AS other
            WHERE other.cluster = own.cluster AND other.began <= own.began
              AND other.ended > own.began) AS running
    FROM matches AS own
)
SELECT cluster, CAST(moment AS DATE) AS start_date, count(*) AS started, max(running) AS peak,
       first(moment ORDER BY running DESC, moment) AS peak_at
FROM starts
GROUP BY ALL
