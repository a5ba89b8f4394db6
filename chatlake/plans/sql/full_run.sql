WITH messages AS (${migrate_messages}),
cold AS (SELECT * FROM messages WHERE sent_at < ${parts/cutoff}),
kept AS (${parts/kept_tokens})
SELECT 'profile' AS stage, 'source_rows' AS metric, count(*) AS n FROM chat_messages
UNION ALL SELECT 'migrate', 'migrated_rows', count(*) FROM messages
UNION ALL SELECT 'migrate', 'quarantined_rows', count(*) FROM chat_messages WHERE sent_at IS NULL
UNION ALL SELECT 'migrate', 'partitions', count(DISTINCT (room_id, bucket_id)) FROM messages
UNION ALL SELECT 'archive', 'archived_rows', count(*) FROM cold
UNION ALL SELECT 'archive', 'months', count(DISTINCT bucket_id) FROM cold
UNION ALL SELECT 'report', 'chart_rows', count(*) FROM (${parts/charts})
UNION ALL SELECT 'text', 'cleaned_rows', count(*) FROM messages
UNION ALL SELECT 'text', 'empty_rows', count(*) FROM messages ANTI JOIN kept USING (room_id, message_id)
UNION ALL SELECT 'text', 'tokens', count(*) FROM kept
