SELECT room_id, message_id, ${parts/id_ticks} AS id_ticks, ${parts/id_time} AS id_time,
       epoch_us(id_time) - epoch_us(sent_at) AS lag_us,
       row_number() OVER (PARTITION BY room_id ORDER BY id_ticks DESC, message_id DESC) AS place
FROM chat_messages
