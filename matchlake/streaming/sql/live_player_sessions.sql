WITH games AS (
    SELECT DISTINCT account_id, match_id, start_time FROM after_rows
    WHERE op IN ('c', 'r') AND account_id <> 4294967295
      AND match_id IS NOT NULL AND start_time IS NOT NULL
), pauses AS (
    SELECT *, start_time - lag(start_time) OVER (PARTITION BY account_id ORDER BY start_time) AS gap
    FROM games
), numbered AS (
    SELECT *, count(*) FILTER (WHERE gap > 7200)
              OVER (PARTITION BY account_id ORDER BY start_time) AS session
    FROM pauses
)
SELECT account_id, epoch_ms(min(start_time) * 1000) AS first_start,
       epoch_ms(max(start_time) * 1000) AS last_start, count(*) AS games
FROM numbered
GROUP BY account_id, session
