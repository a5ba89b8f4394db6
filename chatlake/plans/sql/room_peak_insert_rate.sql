WITH spans AS (
    SELECT room_id, count(*) OVER (PARTITION BY room_id) AS message_rows,
           count(*) OVER (PARTITION BY room_id ORDER BY ${parts/id_ticks}
                          RANGE BETWEEN CURRENT ROW AND 599999999 FOLLOWING) AS peak_rows,
           ${parts/id_time} AS peak_start
    FROM chat_messages)
SELECT * FROM spans
QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY peak_rows DESC, peak_start) = 1
