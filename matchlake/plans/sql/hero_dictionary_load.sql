SELECT id, replace(name, 'npc_hero_', '') AS hero, pull_id FROM pulled_entries WHERE kind = 'heroes'
