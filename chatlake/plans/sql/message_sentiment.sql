WITH messages AS (FROM bucketed_messages)
SELECT room_id, bucket_id, message_id, hits, score,
       CASE sign(score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM (${parts/scored_messages})
