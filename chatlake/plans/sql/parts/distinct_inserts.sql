SELECT DISTINCT * FROM message_writes WHERE is_edited IS NOT TRUE
