WITH source AS (${parts/rekeyed_source})
SELECT room_id, bucket_id, message_id, 'missing_in_target' AS status, NULL AS differing_columns
FROM source ANTI JOIN bucketed_messages USING (room_id, bucket_id, message_id)
UNION ALL
SELECT room_id, bucket_id, message_id, 'only_in_target', NULL
FROM bucketed_messages ANTI JOIN source USING (room_id, bucket_id, message_id)
UNION ALL
SELECT room_id, bucket_id, message_id, 'different',
       concat_ws(',',
                 CASE WHEN s.user_id IS DISTINCT FROM t.user_id THEN 'user_id' END,
                 CASE WHEN s.content IS DISTINCT FROM t.content THEN 'content' END,
                 CASE WHEN s.msg_type IS DISTINCT FROM t.msg_type THEN 'msg_type' END,
                 CASE WHEN s.device IS DISTINCT FROM t.device THEN 'device' END,
                 CASE WHEN s.is_edited IS DISTINCT FROM t.is_edited THEN 'is_edited' END,
                 CASE WHEN s.sent_at IS DISTINCT FROM t.sent_at THEN 'sent_at' END) AS differing
FROM source s JOIN bucketed_messages t USING (room_id, bucket_id, message_id)
WHERE differing <> ''
