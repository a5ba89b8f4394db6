WITH requests AS (
    SELECT DISTINCT request_id, room_id, bucket_id, coalesce(page_size, 50) AS page_size,
           lower(before_id[16:18] || before_id[10:13] || before_id) AS cursor_key
    FROM page_requests
    WHERE before_id IS NULL OR regexp_full_match(lower(before_id),
        '[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}')),
stored AS (
    SELECT *, message_id[16:18] || message_id[10:13] || message_id AS sort_key FROM bucketed_messages)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY sort_key DESC, s.bucket_id DESC) AS place,
       room_id, s.bucket_id, message_id, user_id, content,
       count(*) OVER (PARTITION BY request_id) > page_size AS has_more
FROM requests r JOIN stored s USING (room_id)
WHERE (r.bucket_id IS NULL OR r.bucket_id = s.bucket_id)
  AND (cursor_key IS NULL OR sort_key < cursor_key)
QUALIFY place <= page_size
