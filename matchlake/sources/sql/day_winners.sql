-- The last written player of each day, match and account.
SELECT *, CAST(year(started) AS INT) AS year, CAST(month(started) AS INT) AS month,
       CAST(day(started) AS INT) AS day
FROM (SELECT *, epoch_ms(start_time * 1000) AS started FROM fetched_players)
WHERE start_time IS NOT NULL AND match_id IS NOT NULL AND account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CAST(started AS DATE), match_id, account_id
                           ORDER BY fetched_at DESC, fetch_id DESC, player_index DESC) = 1
