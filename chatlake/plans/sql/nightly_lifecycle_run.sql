WITH upserted AS (
    SELECT *, CASE WHEN sent_at < ${parts/cutoff} THEN 'moved'
                   WHEN written_at + INTERVAL 30 DAY <= ${parts/run_time} THEN 'purged'
                   ELSE 'closing' END AS fate
    FROM (${upsert_message_writes})),
entries AS (
    SELECT bucket_id, fate FROM upserted
    UNION ALL
    SELECT bucket_id, 'opening' FROM bucketed_messages
    UNION ALL
    SELECT bucket_id, 'added'
    FROM upserted ANTI JOIN bucketed_messages USING (room_id, bucket_id, message_id)
    UNION ALL
    SELECT bucket_id, 'archive'
    FROM (SELECT room_id, bucket_id, message_id FROM archived_messages
          UNION
          SELECT room_id, bucket_id, message_id FROM upserted WHERE fate = 'moved'))
SELECT bucket_id,
       count(*) FILTER (fate = 'opening') AS opening_rows,
       count(*) FILTER (fate = 'added') AS added_rows,
       count(*) FILTER (fate = 'moved') AS moved_rows,
       count(*) FILTER (fate = 'purged') AS purged_rows,
       count(*) FILTER (fate = 'closing') AS closing_rows,
       count(*) FILTER (fate = 'archive') AS archive_rows
FROM entries
GROUP BY bucket_id
