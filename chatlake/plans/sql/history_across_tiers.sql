WITH chosen AS (
    SELECT *
    FROM (SELECT *, 'live' AS tier FROM bucketed_messages
          UNION ALL
          SELECT *, 'archive' FROM archived_messages)
    QUALIFY row_number() OVER (PARTITION BY room_id, message_id
                               ORDER BY tier DESC, written_at DESC NULLS LAST, bucket_id DESC) = 1)
SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY ${parts/id_ticks}, message_id) AS seq
FROM chosen
