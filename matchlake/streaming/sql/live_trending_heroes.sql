SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY picks DESC, hero_id) AS INT)
           AS place,
       hero_id, picks, CAST(sum(picks) OVER (PARTITION BY window_start) AS BIGINT) AS window_picks
FROM (
    SELECT window_start, hero_id, count(*) AS picks
    FROM (
        SELECT DISTINCT match_id, hero_id, start_time,
               epoch_ms((start_time // 3600 - unnest(range(6))) * 3600000) AS window_start
        FROM after_rows
        WHERE op IN ('c', 'r') AND match_id IS NOT NULL AND hero_id > 0 AND start_time IS NOT NULL
    )
    GROUP BY ALL
)
QUALIFY place <= 5
