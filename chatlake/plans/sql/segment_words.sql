SELECT room_id, bucket_id, message_id, coalesce(string_agg(word, ' ' ORDER BY word_at), '') AS segmented,
       count(word) AS word_count, count(*) FILTER (parts > 1) AS compound_count
FROM bucketed_messages LEFT JOIN (${parts/segmented_words}) USING (room_id, bucket_id, message_id)
GROUP BY ALL
