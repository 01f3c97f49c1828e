SELECT served.* EXCLUDE (origin, arrival)
       REPLACE (strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time)
FROM served_rows AS served
JOIN changes ON msg_offset = arrival
WHERE origin = 'topic' AND match_id IS NOT NULL AND hero IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY match_id, hero
    ORDER BY served.start_time DESC, log_file DESC, log_pos DESC, log_row DESC, arrival DESC
) = 1
