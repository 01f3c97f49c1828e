WITH games AS (
    SELECT account_id, match_id, min(start_time) AS began, if(bool_or(win), 'W', 'L') AS result
    FROM unique_rows
    WHERE account_id <> 4294967295 AND match_id IS NOT NULL AND start_time IS NOT NULL
      AND win IS NOT NULL
    GROUP BY account_id, match_id HAVING count(DISTINCT win) = 1
), careers AS (
    SELECT account_id, string_agg(result, '' ORDER BY began, match_id) AS form
    FROM games GROUP BY account_id
)
SELECT account_id, len(form) AS games,
       list_max([len(run) FOR run IN split(form, 'L')]) AS longest_wins,
       list_max([len(run) FOR run IN split(form, 'W')]) AS longest_losses,
       len(rtrim(form, 'L')) - len(rtrim(form, 'W')) AS current_streak
FROM careers
