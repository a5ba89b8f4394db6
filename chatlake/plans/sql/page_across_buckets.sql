SELECT * FROM (${latest_messages_per_room}) WHERE room_id = 'room_999'
