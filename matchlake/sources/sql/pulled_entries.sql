-- The last entry of each id in those pulls.
SELECT kind, pull_id, entry.*
FROM (SELECT *, unnest(entries) AS entry, unnest(range(len(entries))) AS place FROM newest_pulls)
WHERE entry.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, entry.id ORDER BY place DESC) = 1
