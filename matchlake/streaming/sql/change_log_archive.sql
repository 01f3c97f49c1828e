SELECT msg_offset, op, epoch_ms(committed_ms) AS committed_at, epoch_ms(sent_ms) AS sent_at,
       log_file, log_pos, log_row, coalesce(snapshot IN ('true', 'last'), false) AS is_snapshot,
       old IS NOT NULL AS has_before, new IS NOT NULL AS has_after,
       if(has_after, new.match_id, old.match_id) AS match_id,
       if(has_after, new.player_slot, old.player_slot) AS player_slot
FROM changes
WHERE op IN ('c', 'r', 'u', 'd')
