WITH later AS (
    SELECT old, new FROM changes
    WHERE op IN ('c', 'u', 'd') AND committed_ms >= epoch_ms(TIMESTAMP '2025-01-02')
    QUALIFY row_number() OVER (PARTITION BY log_file, log_pos, log_row ORDER BY msg_offset) = 1
)
SELECT *, count(*) AS copies
FROM (
    (SELECT * FROM match_data UNION ALL SELECT new.* FROM later WHERE new IS NOT NULL)
    EXCEPT ALL
    SELECT old.* FROM later WHERE old IS NOT NULL
)
GROUP BY ALL
