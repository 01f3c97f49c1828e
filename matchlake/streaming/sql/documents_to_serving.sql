SELECT * EXCLUDE (origin, arrival) REPLACE (strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time)
FROM served_rows
WHERE origin = 'documents' AND match_id IS NOT NULL AND hero IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, hero
                           ORDER BY start_time DESC NULLS LAST, arrival DESC) = 1
