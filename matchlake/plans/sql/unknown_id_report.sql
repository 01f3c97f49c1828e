SELECT kind, id, count(*) AS uses, count(DISTINCT match_id) AS matches,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM (
    SELECT 'hero' AS kind, hero_id AS id, match_id, start_time FROM unique_rows
    UNION ALL
    SELECT 'item', unnest(slots), match_id, start_time FROM unique_rows
)
WHERE id <> 0
  AND NOT if(kind = 'hero', id IN (SELECT id FROM hero_catalog),
             id IN (SELECT id FROM item_catalog))
GROUP BY ALL
