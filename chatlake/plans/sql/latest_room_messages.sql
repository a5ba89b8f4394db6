SELECT *, row_number() OVER (ORDER BY ${parts/id_ticks} DESC, message_id DESC) AS place
FROM bucketed_messages
WHERE room_id = 'room_1' AND bucket_id = '2026-07'
QUALIFY place <= 50
