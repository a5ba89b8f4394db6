WITH latest AS (
    SELECT * EXCLUDE write_id FROM message_writes
    QUALIFY row_number() OVER (PARTITION BY room_id, message_id
                               ORDER BY written_at DESC, write_id DESC) = 1)
SELECT *, row_number() OVER (PARTITION BY room_id
                             ORDER BY ${parts/id_ticks} DESC, message_id DESC) AS place
FROM latest
QUALIFY place <= 50
