WITH changes AS (
    SELECT room_id, message_id, strftime(sent_at, '%Y-%m') AS bucket_id, written_at
    FROM chat_messages WHERE written_at IS NULL OR written_at > TIMESTAMP '2026-10-01'),
decided AS (
    SELECT room_id, message_id, c.bucket_id,
           CASE WHEN c.bucket_id IS NULL THEN 'quarantined'
                WHEN count(t.bucket_id) = 0 THEN 'inserted'
                WHEN bool_or(t.written_at > coalesce(c.written_at, '-infinity')) THEN 'skipped'
                WHEN bool_or(t.bucket_id <> c.bucket_id) THEN 'moved'
                ELSE 'updated' END AS action,
           count(t.bucket_id) AS copies_before
    FROM changes c LEFT JOIN bucketed_messages t USING (room_id, message_id)
    GROUP BY room_id, message_id, c.bucket_id)
SELECT *, CASE WHEN action IN ('quarantined', 'skipped') THEN copies_before ELSE 1 END AS copies_after
FROM decided
