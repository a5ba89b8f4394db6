WITH incoming AS (${migrate_messages})
SELECT *, 'inserted' AS outcome
FROM incoming ANTI JOIN bucketed_messages USING (room_id, bucket_id, message_id)
UNION ALL
SELECT *, 'replaced' FROM incoming SEMI JOIN bucketed_messages USING (room_id, bucket_id, message_id)
UNION ALL
SELECT *, 'kept' FROM bucketed_messages ANTI JOIN incoming USING (room_id, bucket_id, message_id)
