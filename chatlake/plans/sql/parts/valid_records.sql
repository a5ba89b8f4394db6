SELECT DISTINCT room_id, message_id, ${parts/values}, received_at AS written_at, record_id
FROM (${validate_message_feed}) JOIN message_feed USING (record_id)
WHERE reject_reason IS NULL
