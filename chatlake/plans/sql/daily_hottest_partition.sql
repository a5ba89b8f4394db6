SELECT insert_day, (sum(n) OVER whole_day)::BIGINT AS day_rows,
       count(*) OVER whole_day AS active_partitions, room_id, bucket_id, n AS hottest_rows,
       n / sum(n) OVER whole_day AS share
FROM (SELECT ${parts/id_time}::DATE AS insert_day, room_id, bucket_id, count(*) AS n
      FROM bucketed_messages GROUP BY ALL)
WINDOW whole_day AS (PARTITION BY insert_day)
QUALIFY row_number() OVER (PARTITION BY insert_day ORDER BY n DESC, room_id, bucket_id) = 1
