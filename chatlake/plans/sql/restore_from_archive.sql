SELECT a.* REPLACE (${parts/run_time} AS written_at),
       CASE WHEN b.message_id IS NULL THEN 'inserted' ELSE 'revived' END AS outcome
FROM archived_messages a LEFT JOIN bucketed_messages b USING (room_id, bucket_id, message_id)
WHERE a.sent_at >= TIMESTAMP '2025-10-01' AND a.sent_at < TIMESTAMP '2026-01-01'
  AND (b.message_id IS NULL OR b.written_at + INTERVAL 30 DAY <= ${parts/run_time})
