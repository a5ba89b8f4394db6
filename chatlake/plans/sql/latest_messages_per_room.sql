SELECT *, row_number() OVER (PARTITION BY room_id
                             ORDER BY ${parts/id_ticks} DESC, message_id DESC, bucket_id DESC) AS place
FROM bucketed_messages
QUALIFY place <= 50
