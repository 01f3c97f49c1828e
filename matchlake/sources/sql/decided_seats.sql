-- The rows on a side of a match whose results agree, and whether that side won.
SELECT match_id, player_slot, hero_id, leaver_status, (player_slot < 10) = result AS won
FROM match_data
JOIN (
    SELECT match_id, bool_or(radiant_win) AS result FROM match_data
    GROUP BY match_id HAVING count(DISTINCT radiant_win) = 1
) USING (match_id)
WHERE player_slot <> 10
