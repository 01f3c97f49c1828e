WITH sample AS (
    SELECT arg_min(doc, msg_offset) AS doc FROM message_json
    WHERE (doc ->> '$.payload.op') = 'c' AND json_type(doc, '$.payload.after') = 'OBJECT'
), nodes AS (
    SELECT fullkey, type
    FROM (SELECT doc -> 'payload' AS payload FROM message_json), json_tree(payload)
)
SELECT 'payload' || replace(leaf.fullkey[2:], '"', '') AS path,
       CASE WHEN leaf.type LIKE '%BIGINT' THEN 'bigint'
            WHEN leaf.type IN ('VARCHAR', 'NULL') THEN 'string'
            ELSE lower(leaf.type) END AS data_type,
       (SELECT count(*) FROM nodes WHERE fullkey = leaf.fullkey AND type <> 'NULL') AS filled
FROM sample, json_tree(doc -> 'payload') AS leaf
WHERE leaf.type <> 'OBJECT' AND leaf.fullkey NOT LIKE '%[%'
