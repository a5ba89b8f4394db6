WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY room_id, bucket_id
                                 ORDER BY ${parts/id_ticks} DESC, message_id DESC) AS place
    FROM bucketed_messages),
pages AS (
    SELECT room_id, bucket_id, (place + 49) // 50 AS page_no, count(*) AS message_rows,
           arg_min(message_id, place) AS newest_id, arg_max(message_id, place) AS oldest_id
    FROM placed GROUP BY ALL)
SELECT *, lag(oldest_id) OVER (PARTITION BY room_id, bucket_id ORDER BY page_no) AS before_id
FROM pages
