SELECT CAST(epoch_ms(start_time * 1000) AS DATE) AS start_date, count(*) AS log_rows,
       count(*) FILTER (WHERE kept) AS kept_rows,
       count(DISTINCT match_id) FILTER (WHERE kept) AS kept_matches,
       CAST(coalesce(sum(gold_per_min) FILTER (WHERE kept), 0) AS BIGINT) AS kept_gold
FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, hero
                                 ORDER BY start_time DESC NULLS LAST, msg_offset DESC) = 1 AS kept
    FROM keyable_rows
)
GROUP BY ALL
