WITH marked AS (
    SELECT *, player_slot IN (0, 1, 2, 3, 4, 128, 129, 130, 131, 132) AS standard,
           count(*) OVER (PARTITION BY match_id, player_slot) AS slot_rows,
           count(DISTINCT player_slot) OVER (PARTITION BY match_id, hero_id) AS hero_slots
    FROM (SELECT *, count(*) AS copies FROM match_data WHERE match_id IS NOT NULL GROUP BY ALL)
)
SELECT match_id, CAST(sum(copies) AS BIGINT) AS stored_rows, count(*) AS distinct_rows,
       10 - count(DISTINCT player_slot) FILTER (WHERE standard) AS missing_slots,
       count(*) FILTER (WHERE standard IS NOT TRUE) AS odd_slot_rows,
       count(DISTINCT player_slot) FILTER (WHERE slot_rows > 1) AS conflicting_slots,
       count(DISTINCT hero_id) FILTER (WHERE hero_id > 0 AND hero_slots > 1) AS repeated_heroes,
       CAST(count(DISTINCT radiant_win) > 1 AS BIGINT) + CAST(count(DISTINCT duration) > 1 AS INT)
           + CAST(count(DISTINCT start_time) > 1 AS INT) + CAST(count(DISTINCT cluster) > 1 AS INT)
           + CAST(count(DISTINCT lobby_type) > 1 AS INT) AS mixed_columns,
       count(radiant_win) = 0 AS no_result
FROM marked
GROUP BY match_id
HAVING stored_rows > distinct_rows OR no_result
    OR greatest(missing_slots, odd_slot_rows, conflicting_slots, repeated_heroes, mixed_columns) > 0
