SELECT date_trunc('hour', epoch_ms(committed_ms)) AS commit_hour, count(*) AS inserts,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag,
       max(lag) AS max_lag, max(epoch_us(msg_time) // 1000 - committed_ms) AS max_delivery_ms
FROM (
    SELECT *, CAST(floor(committed_ms / 1000) AS BIGINT) - new.start_time - new.duration AS lag
    FROM changes WHERE op = 'c' AND lag IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_file, log_pos, log_row ORDER BY msg_offset) = 1
)
GROUP BY commit_hour
