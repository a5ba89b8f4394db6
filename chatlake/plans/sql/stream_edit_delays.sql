SELECT DISTINCT e.write_id AS edit_write_id, o.write_id AS original_write_id, room_id, message_id,
       epoch_us(e.written_at) - epoch_us(o.written_at) AS delay_us,
       e.content IS DISTINCT FROM o.content AS content_changed
FROM message_writes e JOIN message_writes o USING (room_id, message_id)
WHERE e.is_edited AND o.is_edited IS NOT TRUE
  AND e.written_at BETWEEN o.written_at AND o.written_at + INTERVAL 1 HOUR
