WITH deployed AS (
    SELECT 'heroes' AS kind, id, [name, NULL] AS was FROM hero_catalog
    UNION ALL
    SELECT 'items', id, [name, localized_name] FROM item_catalog
), pulled AS (
    SELECT kind, id, [name, if(kind = 'items', localized_name, NULL)] AS now FROM pulled_entries
)
SELECT kind, id, coalesce(now, was)[1] AS name, coalesce(now, was)[2] AS localized_name,
       CASE WHEN kind NOT IN (SELECT kind FROM newest_pulls) THEN 'unchanged'
            WHEN was IS NULL THEN 'added'
            WHEN now IS NULL THEN 'retired'
            WHEN was IS DISTINCT FROM now THEN 'renamed'
            ELSE 'unchanged' END AS status
FROM deployed FULL JOIN pulled USING (kind, id)
