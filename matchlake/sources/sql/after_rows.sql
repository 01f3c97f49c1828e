-- Every after image, with its message and its hero's name.
SELECT image.*, hero
FROM (SELECT msg_offset, msg_time, op, new.* FROM changes WHERE new IS NOT NULL) AS image
LEFT JOIN hero_labels USING (hero_id)
