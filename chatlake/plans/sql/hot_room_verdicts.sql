WITH rooms AS (
    SELECT room_id, count(*) AS message_rows, count(DISTINCT strftime(sent_at, '%Y-%m')) AS bucket_count,
           sum(count(*)) OVER () AS total
    FROM chat_messages GROUP BY room_id),
largest AS (
    SELECT room_id, bucket_id, count(*) AS n
    FROM (${parts/rekeyed_source}) GROUP BY room_id, bucket_id
    QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY n DESC, bucket_id) = 1)
SELECT room_id, message_rows, message_rows / total AS share, bucket_count,
       bucket_id AS largest_bucket, coalesce(n, 0) AS largest_bucket_rows,
       coalesce(n, 0) * 100 >= total AS still_hot
FROM rooms LEFT JOIN largest USING (room_id)
WHERE message_rows * 100 >= total
