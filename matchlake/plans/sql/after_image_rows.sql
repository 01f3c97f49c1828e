SELECT msg_offset, new.* FROM changes
