WITH totals AS (
    SELECT user_id, count(*) AS message_rows, count(DISTINCT room_id) AS rooms,
           count(DISTINCT sent_at::DATE) AS active_days, max(sent_at) AS last_sent_at
    FROM bucketed_messages WHERE user_id IS NOT NULL GROUP BY user_id),
devices AS (
    SELECT user_id, device AS main_device
    FROM bucketed_messages WHERE device IS NOT NULL GROUP BY user_id, device
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device) = 1),
days AS (
    SELECT *, lag(day) OVER (PARTITION BY user_id ORDER BY day) IS DISTINCT FROM day - 1 AS opens
    FROM (SELECT DISTINCT user_id, sent_at::DATE AS day FROM bucketed_messages WHERE day IS NOT NULL)),
streaks AS (
    SELECT user_id, max(length) AS longest
    FROM (SELECT user_id,
                 day - max(day) FILTER (opens) OVER (PARTITION BY user_id ORDER BY day) + 1 AS length
          FROM days)
    GROUP BY user_id)
SELECT user_id, message_rows, rooms, main_device, active_days, coalesce(longest, 0) AS longest_streak,
       last_sent_at, rank() OVER (ORDER BY message_rows DESC) AS place
FROM totals LEFT JOIN devices USING (user_id) LEFT JOIN streaks USING (user_id)
