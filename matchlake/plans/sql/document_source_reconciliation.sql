WITH expected AS (
    SELECT * EXCLUDE (fetch_id, fetched_at, player_index, details) FROM newest_players
), compared AS (
    SELECT match_id, 'both' AS place FROM (FROM expected INTERSECT FROM match_data)
    UNION ALL SELECT match_id, 'document' FROM (FROM expected EXCEPT FROM match_data)
    UNION ALL SELECT match_id, 'table' FROM (FROM match_data EXCEPT FROM expected)
)
SELECT match_id, fetch_id, count(*) FILTER (WHERE place = 'both') AS in_both,
       count(*) FILTER (WHERE place = 'document') AS only_in_document,
       count(*) FILTER (WHERE place = 'table') AS only_in_table,
       CASE WHEN only_in_document = count(*) THEN 'missing'
            WHEN only_in_table > 0 THEN 'different'
            WHEN only_in_document > 0 THEN 'incomplete'
            ELSE 'equal' END AS status
FROM (SELECT DISTINCT match_id, fetch_id FROM newest_players) JOIN compared USING (match_id)
GROUP BY match_id, fetch_id
