SELECT * FROM bucketed_messages WHERE msg_type IN ('image', 'file') AND device IN ('web', 'desktop')
