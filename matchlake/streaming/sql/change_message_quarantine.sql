SELECT msg_offset,
       CASE WHEN msg_value IS NULL THEN 'tombstone'
            WHEN NOT readable THEN 'unreadable'
            WHEN new IS NULL THEN if(op = 'd', 'delete', 'no_after_image')
            WHEN new.match_id IS NULL THEN 'no_match_id'
            WHEN hero IS NULL THEN 'unknown_hero' END AS reason,
       op, octet_length(msg_value) AS value_bytes
FROM changes LEFT JOIN hero_labels ON hero_labels.hero_id = new.hero_id
WHERE reason IS NOT NULL
