WITH checked AS (
    SELECT room_id,
           sent_at IS NULL AS missing_sent_at,
           user_id IS NULL AS missing_user,
           msg_type = 'text'
               AND regexp_replace(coalesce(content, ''), ${parts/outer_space}, '') = '' AS blank_text,
           coalesce(msg_type, '') NOT IN ('text', 'image', 'file', 'link') AS unknown_msg_type,
           coalesce(device, '') NOT IN ('ios', 'android', 'web', 'desktop') AS unknown_device,
           sent_at > written_at AS sent_after_write,
           count(DISTINCT room_id) OVER (PARTITION BY message_id) > 1 AS id_in_several_rooms
    FROM chat_messages),
failures AS (
    SELECT * FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE room_id) INTO NAME check_name VALUE failed)
    WHERE failed),
checks AS (
    SELECT unnest(['missing_sent_at', 'missing_user', 'blank_text', 'unknown_msg_type',
                   'unknown_device', 'sent_after_write', 'id_in_several_rooms']) AS check_name)
SELECT check_name, count(room_id) AS bad_rows, count(DISTINCT room_id) AS rooms,
       count(room_id) / (SELECT nullif(count(*), 0) FROM chat_messages) AS share
FROM checks LEFT JOIN failures USING (check_name)
GROUP BY check_name
