('0x' || message_id[16:18] || message_id[10:13] || message_id[1:8])::BIGINT
