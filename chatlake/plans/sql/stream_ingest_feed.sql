SELECT room_id, strftime(sent_at, '%Y-%m') AS bucket_id, message_id, ${parts/values}, written_at
FROM (${parts/valid_records})
QUALIFY row_number() OVER (PARTITION BY room_id, bucket_id, message_id
                           ORDER BY written_at DESC, record_id DESC) = 1
