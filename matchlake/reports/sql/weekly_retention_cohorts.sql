WITH weeks AS (
    SELECT DISTINCT account_id,
           CAST(date_trunc('week', epoch_ms(start_time * 1000)) AS DATE) AS week
    FROM match_data WHERE account_id <> 4294967295 AND start_time IS NOT NULL
), cohorts AS (
    SELECT account_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS size
    FROM weeks GROUP BY account_id
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later, count(*) AS active,
       size AS cohort_size, count(*) / size AS retention
FROM weeks JOIN cohorts USING (account_id)
GROUP BY cohort_week, week, size
