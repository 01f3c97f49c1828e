SELECT CAST(row_number() OVER (ORDER BY match_id DESC) AS INT) AS place,
       match_id, match_seq_num, start_time, lobby_type, polls
FROM listed_entries
JOIN (SELECT match_id, count(DISTINCT poll_id) AS polls FROM listed_entries GROUP BY match_id)
USING (match_id)
WHERE age = 1
QUALIFY place <= 10
