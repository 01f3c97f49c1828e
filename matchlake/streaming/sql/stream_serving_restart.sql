SELECT match_id, count(*) AS appended_rows,
       count(DISTINCT hero) FILTER (WHERE match_id IS NOT NULL) AS keyed_rows
FROM after_rows
GROUP BY match_id
