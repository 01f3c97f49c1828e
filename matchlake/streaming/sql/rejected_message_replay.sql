SELECT match_id, replace(pulled.name, 'npc_hero_', '') AS hero, msg_offset,
       account_id, player_slot, gold_per_min
FROM after_rows
JOIN pulled_entries AS pulled ON pulled.kind = 'heroes' AND pulled.id = hero_id
WHERE after_rows.hero IS NULL AND match_id IS NOT NULL AND pulled.name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY match_id, replace(pulled.name, 'npc_hero_', '')
    ORDER BY start_time DESC NULLS LAST, msg_offset DESC
) = 1
