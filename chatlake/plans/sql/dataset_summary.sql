SELECT 'total_rows' AS metric, 'all' AS item, count(*) AS n FROM bucketed_messages
UNION ALL
SELECT 'rooms', 'all', count(DISTINCT room_id) FROM bucketed_messages
UNION ALL
SELECT 'hot_room_buckets', 'all', count(DISTINCT bucket_id)
FROM bucketed_messages WHERE room_id = 'room_999'
UNION ALL
(SELECT 'largest_room', room_id, count(*) FROM bucketed_messages GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 1)
UNION ALL
SELECT 'device', device, count(*) FROM bucketed_messages GROUP BY 2
UNION ALL
SELECT 'msg_type', msg_type, count(*) FROM bucketed_messages GROUP BY 2
UNION ALL
(SELECT 'top_user', user_id, count(*)
 FROM bucketed_messages GROUP BY 2 ORDER BY 3 DESC, 2 NULLS LAST LIMIT 5)
