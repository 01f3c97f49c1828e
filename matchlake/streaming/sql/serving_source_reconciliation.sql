WITH keyed AS (
    SELECT msg_offset, msg_time, new,
           {'match_id': old.match_id, 'hero': was.hero} AS old_key,
           {'match_id': new.match_id, 'hero': now.hero} AS new_key
    FROM changes
    LEFT JOIN hero_labels AS was ON was.hero_id = old.hero_id
    LEFT JOIN hero_labels AS now ON now.hero_id = new.hero_id
), served AS (
    SELECT new_key AS key, msg_offset AS served_offset
    FROM keyed
    WHERE new_key.match_id IS NOT NULL AND new_key.hero IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY new_key
                               ORDER BY new.start_time DESC NULLS LAST, msg_offset DESC) = 1
), lasts AS (
    SELECT key, max(msg_offset) AS last_offset
    FROM (SELECT msg_offset, unnest([old_key, new_key]) AS key FROM keyed)
    GROUP BY key
)
SELECT key.match_id, key.hero,
       CASE WHEN new IS NULL THEN 'deleted'
            WHEN new_key IS NOT DISTINCT FROM key THEN 'stale'
            ELSE 'moved' END AS status,
       served_offset, last_offset, msg_time AS changed_at
FROM served JOIN lasts USING (key) JOIN keyed ON msg_offset = last_offset
WHERE served_offset <> last_offset
