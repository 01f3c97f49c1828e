WITH updates AS (
    SELECT to_json(old) AS old, to_json(new) AS new FROM changes
    WHERE op = 'u' AND old IS NOT NULL AND new IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_file, log_pos, log_row ORDER BY msg_offset) = 1
)
SELECT column_name, count(new) AS changed,
       count(new) FILTER (WHERE (new ->> column_name) IS NULL) AS set_to_null,
       count(new) FILTER (WHERE (old ->> column_name) IS NULL) AS filled_in,
       count(DISTINCT new ->> 'match_id') AS matches
FROM (DESCRIBE match_data)
LEFT JOIN updates ON (old ->> column_name) IS DISTINCT FROM (new ->> column_name)
GROUP BY column_name
