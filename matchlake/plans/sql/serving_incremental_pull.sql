WITH winners AS (
    SELECT * FROM (SELECT *, unnest([false, true]) AS is_new FROM keyable_rows)
    WHERE is_new OR msg_time < (SELECT max(msg_time) - INTERVAL 72 HOUR FROM change_messages)
    QUALIFY row_number() OVER (PARTITION BY is_new, match_id, hero
                               ORDER BY start_time DESC NULLS LAST, msg_offset DESC) = 1
)
SELECT match_id, hero, if(old.msg_offset IS NULL, 'insert', 'update') AS change,
       old.msg_offset AS old_offset, new.msg_offset AS new_offset,
       old.gold_per_min AS old_gold_per_min, new.gold_per_min AS new_gold_per_min
FROM (SELECT * FROM winners WHERE is_new) AS new
LEFT JOIN (SELECT * FROM winners WHERE NOT is_new) AS old USING (match_id, hero)
WHERE old_offset IS DISTINCT FROM new_offset
