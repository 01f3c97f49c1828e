SELECT field.key AS field_name,
       field.key IN (SELECT column_name FROM (DESCRIBE match_data)) AS declared,
       count(*) AS messages, count(*) FILTER (WHERE field.type <> 'NULL') AS filled,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (
    SELECT msg_offset, doc -> '$.payload.after' AS image FROM message_json
    WHERE json_type(doc, '$.payload.after') = 'OBJECT'
), json_each(image) AS field
GROUP BY field.key
