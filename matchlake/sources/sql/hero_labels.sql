-- The deployed hero names without their token.
SELECT id AS hero_id, replace(name, 'npc_hero_', '') AS hero FROM hero_catalog
