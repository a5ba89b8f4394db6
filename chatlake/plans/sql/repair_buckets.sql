SELECT b.* REPLACE (coalesce(strftime(sent_at, '%Y-%m'), b.bucket_id) AS bucket_id),
       b.bucket_id AS old_bucket_id, count(*) OVER (PARTITION BY room_id, message_id) AS copies
FROM bucketed_messages b
QUALIFY row_number() OVER (PARTITION BY room_id, message_id
                           ORDER BY written_at DESC NULLS LAST, b.bucket_id DESC) = 1
