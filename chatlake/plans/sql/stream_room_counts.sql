SELECT room_id, date_trunc('hour', sent_at) AS window_start,
       count(DISTINCT write_id) FILTER (is_edited IS NOT TRUE) AS inserts,
       count(DISTINCT write_id) FILTER (is_edited) AS edits, count(DISTINCT user_id) AS users
FROM message_writes
WHERE sent_at IS NOT NULL
GROUP BY ALL
