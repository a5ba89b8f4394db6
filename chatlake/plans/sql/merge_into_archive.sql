SELECT * EXCLUDE incoming, year(sent_at)::INT AS year, month(sent_at)::INT AS month,
       CASE WHEN NOT incoming THEN 'kept'
            WHEN count(*) OVER (PARTITION BY room_id, bucket_id, message_id) = 1 THEN 'added'
            ELSE 'replaced' END AS outcome
FROM (SELECT *, false AS incoming FROM archived_messages
      UNION ALL
      SELECT *, true FROM bucketed_messages WHERE sent_at < ${parts/cutoff})
QUALIFY row_number() OVER (PARTITION BY room_id, bucket_id, message_id
                           ORDER BY written_at DESC NULLS LAST, incoming DESC) = 1
