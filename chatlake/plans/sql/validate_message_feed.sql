WITH objects AS (
    SELECT DISTINCT record_id,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END
           END AS doc
    FROM message_feed),
fields AS (
    SELECT record_id, doc,
           CASE WHEN json_type(doc, 'room_id') = 'VARCHAR' THEN doc ->> 'room_id' END AS room_id,
           CASE WHEN json_type(doc, 'message_id') = 'VARCHAR' THEN lower(doc ->> 'message_id')
           END AS message_id,
           CASE WHEN json_type(doc, 'user_id') = 'VARCHAR' THEN doc ->> 'user_id' END AS user_id,
           CASE WHEN json_type(doc, 'content') = 'VARCHAR' THEN doc ->> 'content' END AS content,
           CASE WHEN json_type(doc, 'msg_type') = 'VARCHAR' THEN doc ->> 'msg_type' END AS msg_type,
           CASE WHEN json_type(doc, 'device') = 'VARCHAR' THEN doc ->> 'device' END AS device,
           CASE WHEN json_type(doc, 'is_edited') = 'BOOLEAN' THEN (doc ->> 'is_edited') = 'true'
           END AS is_edited,
           regexp_extract(
               doc ->> 'sent_at',
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                   || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$',
               ['clock', 'sign', 'hours', 'minutes']) AS stamp
    FROM objects),
timed AS (
    SELECT * EXCLUDE stamp,
           try_cast(stamp.clock AS TIMESTAMP)
               - to_hours(coalesce(try_cast(stamp.sign || stamp.hours AS INT), 0))
               - to_minutes(coalesce(try_cast(stamp.sign || stamp.minutes AS INT), 0)) AS sent_at
    FROM fields),
verdicts AS (
    SELECT record_id,
           CASE WHEN doc IS NULL THEN 'bad_json'
                WHEN coalesce(room_id, '') = '' THEN 'bad_room'
                WHEN NOT regexp_full_match(coalesce(message_id, ''),
                    '[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}') THEN 'bad_id'
                WHEN coalesce(year(sent_at), 0) NOT BETWEEN 1 AND 9999 THEN 'bad_time'
           END AS reject_reason
    FROM timed)
SELECT v.record_id, reject_reason, room_id, message_id, ${parts/values}
FROM verdicts v LEFT JOIN timed t ON t.record_id = v.record_id AND reject_reason IS NULL
