SELECT ['bucket_id,device,msg_type', 'bucket_id,device', 'bucket_id,msg_type', 'bucket_id',
        'device,msg_type', 'device', 'msg_type', 'all'][grouping(bucket_id, device, msg_type) + 1]
           AS grouped_by,
       bucket_id, device, msg_type, count(*) AS message_rows, count(DISTINCT user_id) AS users,
       count(*) FILTER (is_edited) AS edited_rows, edited_rows / message_rows AS edited_share
FROM bucketed_messages
GROUP BY CUBE (bucket_id, device, msg_type)
HAVING count(*) > 0
