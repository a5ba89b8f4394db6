WITH rooms AS (
    SELECT room_id, count(*) AS message_rows, count(DISTINCT bucket_id) AS bucket_count,
           count(DISTINCT user_id) AS users, count(*) FILTER (is_edited) AS edited_rows,
           count(DISTINCT sent_at::DATE) AS active_days,
           min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
    FROM bucketed_messages GROUP BY room_id),
leaders AS (
    SELECT room_id, user_id, count(*) AS n
    FROM bucketed_messages WHERE user_id IS NOT NULL GROUP BY room_id, user_id
    QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY n DESC, user_id) = 1)
SELECT rooms.*, user_id AS top_user, coalesce(n, 0) AS top_user_rows
FROM rooms LEFT JOIN leaders USING (room_id)
