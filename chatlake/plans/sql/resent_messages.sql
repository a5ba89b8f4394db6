WITH flagged AS (
    SELECT *, row_number() OVER repeats AS pos,
           coalesce(sent_at <= lag(sent_at) OVER repeats + INTERVAL 10 SECOND, false) AS is_resend
    FROM chat_messages
    WHERE user_id IS NOT NULL AND content IS NOT NULL AND sent_at IS NOT NULL
    WINDOW repeats AS (PARTITION BY room_id, user_id, content
                       ORDER BY sent_at, ${parts/id_ticks}, message_id))
SELECT room_id, message_id, user_id,
       arg_max(message_id, pos) FILTER (NOT is_resend) OVER earlier AS original_id,
       epoch_us(sent_at) - epoch_us(max(sent_at) FILTER (NOT is_resend) OVER earlier) AS delay_us
FROM flagged
WINDOW earlier AS (PARTITION BY room_id, user_id, content ORDER BY pos)
QUALIFY is_resend
