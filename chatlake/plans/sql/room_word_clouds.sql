WITH messages AS (FROM bucketed_messages)
SELECT room_id, bucket_id, term,
       row_number() OVER (PARTITION BY room_id, bucket_id ORDER BY count(*) DESC, term) AS place,
       count(*) AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY room_id, bucket_id) AS share
FROM (${parts/words})
GROUP BY room_id, bucket_id, term
QUALIFY place <= 20
