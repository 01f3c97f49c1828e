SELECT DISTINCT match_id, player_slot, column_name, item_id,
       deployed.localized_name AS old_label, pulled.localized_name AS new_label
FROM (UNPIVOT match_data ON COLUMNS('^(item|backpack)_') INTO NAME column_name VALUE item_id)
JOIN pulled_entries AS pulled ON kind = 'items' AND pulled.id = item_id
LEFT JOIN item_catalog AS deployed ON deployed.id = item_id
WHERE match_id IS NOT NULL AND player_slot IS NOT NULL AND old_label IS DISTINCT FROM new_label
