WITH partitions AS (
    SELECT room_id, bucket_id, count(*) AS message_rows, sum(size)::BIGINT AS text_bytes,
           max(size) AS largest_row_bytes
    FROM (SELECT *, strlen(concat(user_id, content, msg_type, device)) AS size FROM bucketed_messages)
    GROUP BY ALL)
SELECT room_id, bucket_id, row_number() OVER by_size AS place, message_rows, text_bytes,
       largest_row_bytes,
       sum(text_bytes) OVER by_size / nullif(sum(text_bytes) OVER (), 0) AS cumulative_share
FROM partitions
WINDOW by_size AS (ORDER BY text_bytes DESC, room_id, bucket_id)
QUALIFY place <= 100
