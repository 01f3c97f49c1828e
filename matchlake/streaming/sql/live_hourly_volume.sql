SELECT date_trunc('hour', ended) AS end_hour, cluster,
       count(*) FILTER (WHERE msg_time <= ended + INTERVAL 1 HOUR) AS on_time_rows,
       count(*) FILTER (WHERE msg_time > ended + INTERVAL 1 HOUR) AS late_rows,
       count(DISTINCT match_id) AS matches
FROM (SELECT *, epoch_ms((start_time + duration) * 1000) AS ended FROM after_rows)
WHERE op = 'c' AND match_id IS NOT NULL AND ended IS NOT NULL
GROUP BY ALL
