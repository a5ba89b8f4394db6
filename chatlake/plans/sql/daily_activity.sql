WITH timed AS (
    SELECT *, sent_at::DATE AS day, min(sent_at::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM bucketed_messages WHERE sent_at IS NOT NULL),
days AS (
    SELECT day AS sent_day, count(*) AS message_rows, count(*) FILTER (is_edited) AS edited_rows,
           count(DISTINCT room_id) AS rooms, count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (day = first_day) AS new_users
    FROM timed GROUP BY day)
SELECT days.*, count(DISTINCT user_id) AS users_7d, count(*) / 7 AS mean_rows_7d
FROM days JOIN timed ON day BETWEEN sent_day - 6 AND sent_day
GROUP BY ALL
