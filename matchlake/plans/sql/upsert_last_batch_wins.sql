SELECT match_id, hero, CAST(msg_time AS DATE) AS batch_date, msg_offset,
       account_id, start_time, gold_per_min,
       count(DISTINCT batch_date) OVER (PARTITION BY match_id, hero) AS batches
FROM keyable_rows
QUALIFY row_number() OVER (PARTITION BY match_id, hero
                           ORDER BY batch_date DESC, start_time DESC, msg_offset DESC) = 1
