SELECT * EXCLUDE write_id
FROM (${parts/rekeyed_source} UNION ALL BY NAME ${parts/rekeyed_writes})
QUALIFY row_number() OVER (PARTITION BY room_id, message_id
                           ORDER BY written_at DESC NULLS LAST, write_id DESC NULLS LAST) = 1
