SELECT msg_offset, op, log_file, log_pos, log_row,
       if(new IS NOT NULL, new.match_id, old.match_id) AS match_id
FROM changes
WHERE op IN ('c', 'r', 'u', 'd')
QUALIFY op = 'r' OR log_file IS NULL OR log_pos IS NULL OR log_row IS NULL
     OR msg_offset = min(msg_offset) OVER (PARTITION BY log_file, log_pos, log_row, op = 'r')
