SELECT hero_id,
       CAST(row_number() OVER (PARTITION BY hero_id ORDER BY holders DESC, item) AS INT) AS place,
       item, holders, holders / hero_rows AS hold_rate
FROM (
    SELECT hero_id, localized_name AS item, count(DISTINCT row_id) AS holders
    FROM (SELECT row_id, hero_id, unnest(build) AS id FROM unique_rows WHERE hero_id > 0)
    JOIN item_catalog USING (id)
    WHERE localized_name IS NOT NULL
    GROUP BY ALL
)
JOIN (SELECT hero_id, count(*) AS hero_rows FROM unique_rows GROUP BY hero_id) USING (hero_id)
QUALIFY place <= 6
