-- Every message with its value as JSON, null unless it is one complete object.
SELECT msg_offset, msg_time, msg_value,
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
FROM (SELECT *, try(decode(msg_value)) AS text FROM change_messages)
