SELECT room_id, strftime(sent_at, '%Y-%m') AS bucket_id, message_id, ${parts/values}, written_at
FROM chat_messages
WHERE sent_at IS NOT NULL
