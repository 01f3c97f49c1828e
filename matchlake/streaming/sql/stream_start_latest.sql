SELECT start_position, coalesce(op, 'none') AS op, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (SELECT *, unnest(['earliest', 'latest']) AS start_position FROM changes)
WHERE start_position = 'earliest'
   OR 2 * msg_offset > (SELECT min(msg_offset) + max(msg_offset) FROM change_messages)
GROUP BY ALL
