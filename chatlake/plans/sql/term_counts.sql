WITH messages AS (FROM bucketed_messages)
SELECT term, count(*) AS occurrences, count(DISTINCT (room_id, bucket_id, message_id)) AS message_rows,
       count(DISTINCT room_id) AS rooms
FROM (${parts/kept_tokens})
GROUP BY term
