SELECT * EXCLUDE record_id
FROM (${parts/valid_records})
QUALIFY row_number() OVER (PARTITION BY room_id, message_id ORDER BY written_at DESC, record_id DESC) = 1
