-- The relation "messages" with its dictionary hits and score.
SELECT messages.*, coalesce(hits, 0) AS hits, coalesce(score, 0)::BIGINT AS score
FROM messages
LEFT JOIN (SELECT room_id, bucket_id, message_id, count(*) AS hits, sum(score) AS score
           FROM (${parts/kept_tokens}) JOIN (${parts/lexicon}) USING (term)
           GROUP BY ALL) USING (room_id, bucket_id, message_id)
