user_id, content, msg_type, device, is_edited, sent_at
