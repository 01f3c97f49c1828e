-- The heroes of the winning and the losing team of each decided match.
SELECT DISTINCT match_id, won, hero_id FROM decided_seats WHERE hero_id > 0
