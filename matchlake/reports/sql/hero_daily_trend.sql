WITH picked AS (
    SELECT hero_id, CAST(epoch_ms(start_time * 1000) AS DATE) AS day, win
    FROM unique_rows WHERE hero_id > 0 AND start_time IS NOT NULL
), days AS (
    SELECT hero_id, day AS start_date, count(*) AS picks,
           CAST(rank() OVER (PARTITION BY day ORDER BY count(*) DESC) AS INT) AS day_rank
    FROM picked GROUP BY hero_id, day
)
SELECT days.*, count(*) FILTER (WHERE start_date - day < 7) AS picks_7d,
       count(*) FILTER (WHERE start_date - day >= 7) AS picks_prior_7d,
       avg(CAST(win AS INT)) FILTER (WHERE start_date - day < 7) AS win_rate_7d
FROM days JOIN picked ON days.hero_id = picked.hero_id AND start_date - day BETWEEN 0 AND 13
GROUP BY ALL
