-- The images of row changes; within a message the before image comes first.
SELECT msg_offset, msg_time, is_after, image.*
FROM (
    SELECT msg_offset, msg_time, unnest([false, true]) AS is_after, unnest([old, new]) AS image
    FROM changes WHERE op IN ('c', 'r', 'u', 'd')
)
WHERE image IS NOT NULL
