WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM chat_messages)
    ON COLUMNS(*) INTO NAME item VALUE n)
SELECT 'total' AS section, 'rows' AS item, count(*) AS n, NULL::TIMESTAMP AS at_time,
       NULL::BIGINT AS place
FROM chat_messages
UNION ALL
SELECT 'nulls', item, n, NULL, NULL FROM nulls WHERE n > 0
UNION ALL
SELECT 'time_range', 'min', NULL, min(sent_at), NULL FROM chat_messages
UNION ALL
SELECT 'time_range', 'max', NULL, max(sent_at), NULL FROM chat_messages
UNION ALL
SELECT 'top_room', room_id, count(*), NULL, row_number() OVER (ORDER BY count(*) DESC, room_id) AS place
FROM chat_messages GROUP BY room_id QUALIFY place <= 10
