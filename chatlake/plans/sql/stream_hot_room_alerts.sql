SELECT room_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(DISTINCT write_id) AS writes
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, written_at) - to_minutes(unnest([0, 5])) AS window_start
      FROM message_writes)
GROUP BY room_id, window_start
HAVING writes >= 20
