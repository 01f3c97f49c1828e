-- Every listed entry with a match id; age 1 is the match's newest.
SELECT poll_id, polled_at, entry.*,
       row_number() OVER (PARTITION BY entry.match_id
                          ORDER BY polled_at DESC, poll_id DESC, place DESC) AS age
FROM (SELECT *, unnest(matches) AS entry, unnest(range(len(matches))) AS place FROM polls)
WHERE entry.match_id IS NOT NULL
