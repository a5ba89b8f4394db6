SELECT bucket_id, (CASE WHEN bucket_id < '2026-04' THEN 1 ELSE 2 END)::BIGINT AS finished_in_run,
       count(*) AS message_rows, count(DISTINCT room_id) AS rooms,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (${parts/rekeyed_source})
GROUP BY bucket_id
