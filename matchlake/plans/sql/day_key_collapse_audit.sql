SELECT start_date, count(*) AS seats, count(*) - count(account_id) AS no_account,
       count(account_id) FILTER (WHERE seat = 1) AS kept_rows,
       count(*) FILTER (WHERE seat > 1 AND account_id = 4294967295) AS lost_anonymous,
       count(*) FILTER (WHERE seat > 1 AND account_id <> 4294967295) AS lost_other
FROM (
    SELECT *, row_number() OVER (PARTITION BY start_date, match_id, account_id) AS seat
    FROM (
        SELECT DISTINCT CAST(epoch_ms(start_time * 1000) AS DATE) AS start_date,
               match_id, account_id, player_slot
        FROM match_data WHERE start_time IS NOT NULL AND match_id IS NOT NULL
    )
)
GROUP BY start_date
