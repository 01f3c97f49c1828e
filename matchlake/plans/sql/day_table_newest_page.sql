SELECT year, month, day,
       CAST(row_number() OVER (PARTITION BY year, month, day
                               ORDER BY match_id DESC, account_id DESC) AS INT) AS place,
       match_id, account_id, hero_id, gold_per_min, xp_per_min
FROM day_winners
QUALIFY place <= 20
