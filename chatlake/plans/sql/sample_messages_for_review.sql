SELECT room_id, bucket_id, message_id, msg_type, m.user_id, content, clean_text
FROM bucketed_messages m JOIN (${clean_messages}) USING (room_id, bucket_id, message_id)
QUALIFY row_number() OVER (PARTITION BY bucket_id, msg_type
                           ORDER BY md5('42:' || room_id || ':' || message_id), room_id, message_id) <= 5
