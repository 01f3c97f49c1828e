WITH builds AS (
    SELECT build, win, count(*) OVER () AS total FROM unique_rows WHERE len(build) > 0
), subsets AS (
    SELECT [id FOR id, place IN build IF (mask >> (place - 1)) & 1 = 1] AS ids, win, total
    FROM (SELECT *, unnest(range(1 << len(build))) AS mask FROM builds)
)
SELECT array_to_string(ids, ',') AS item_set, CAST(len(ids) AS INT) AS set_size,
       count(*) AS holders, count(*) / total AS support, avg(CAST(win AS INT)) AS win_rate
FROM subsets
WHERE len(ids) > 1
GROUP BY ids, total HAVING count(*) * 200 >= total
