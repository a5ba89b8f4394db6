SELECT *, ${parts/id_time} AS inserted_at, strftime(inserted_at, '%Y-%m') AS suggested_bucket_id
FROM chat_messages
WHERE sent_at IS NULL
