-- The charts about the relation "messages", and the one about edits in the source.
SELECT chart, label, cnt,
       CASE WHEN chart IN ('device', 'edited') AND total > 0
            THEN ((cnt * 10000 // total + 5) // 10) / 10 END AS pct,
       CASE WHEN chart = 'top_rooms' THEN cnt = largest END AS is_max
FROM (
    SELECT *, sum(cnt) OVER (PARTITION BY chart) AS total, max(cnt) OVER (PARTITION BY chart) AS largest
    FROM (
        (SELECT 'top_rooms' AS chart, room_id AS label, count(*) AS cnt
         FROM messages GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
        UNION ALL
        (SELECT 'top_users', user_id, count(*)
         FROM messages GROUP BY 2 ORDER BY 3 DESC, 2 NULLS LAST LIMIT 15)
        UNION ALL
        SELECT 'device', device, count(*) FROM messages GROUP BY 2
        UNION ALL
        SELECT 'msg_type', msg_type, count(*) FROM messages GROUP BY 2
        UNION ALL
        SELECT 'hour', h::VARCHAR, count(sent_at)
        FROM range(24) hours(h) LEFT JOIN messages ON hour(sent_at) = h GROUP BY 2
        UNION ALL
        SELECT 'hot_room_buckets', bucket_id, count(*)
        FROM messages WHERE room_id = 'room_999' GROUP BY 2
        UNION ALL
        SELECT 'edited', 'edited', count(*) FROM chat_messages WHERE is_edited
        UNION ALL
        SELECT 'edited', 'not_edited', count(*) FROM chat_messages WHERE is_edited IS NOT TRUE))
