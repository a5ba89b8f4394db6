SELECT room_id, bucket_id, count(*) FILTER (side = 'source') AS source_rows,
       count(*) FILTER (side = 'target') AS target_rows, NOT bool_or(side = 'difference') AS in_sync
FROM (SELECT room_id, bucket_id, 'source' AS side FROM (${parts/rekeyed_source})
      UNION ALL
      SELECT room_id, bucket_id, 'target' FROM bucketed_messages
      UNION ALL
      SELECT room_id, bucket_id, 'difference' FROM (${reconcile_source_target}))
GROUP BY ALL
