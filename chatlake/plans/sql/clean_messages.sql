WITH messages AS (FROM bucketed_messages)
SELECT room_id, bucket_id, message_id, messages.user_id,
       coalesce(string_agg(term, ' ' ORDER BY pos), '') AS clean_text, count(term) AS token_count
FROM messages LEFT JOIN (${parts/kept_tokens}) USING (room_id, bucket_id, message_id)
GROUP BY ALL
