SELECT room_id, user_id, lag(user_id) OVER history AS replied_to,
       epoch_us(sent_at) - epoch_us(lag(sent_at) OVER history) AS wait_us
FROM bucketed_messages
WHERE sent_at IS NOT NULL AND user_id IS NOT NULL
WINDOW history AS (PARTITION BY room_id ORDER BY sent_at, ${parts/id_ticks}, message_id, bucket_id)
QUALIFY user_id <> replied_to AND wait_us <= 1800000000
