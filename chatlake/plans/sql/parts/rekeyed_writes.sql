SELECT room_id, strftime(sent_at, '%Y-%m') AS bucket_id, message_id, ${parts/values}, written_at,
       write_id
FROM message_writes
WHERE sent_at IS NOT NULL
