WITH months AS (
    SELECT room_id, date_trunc('month', sent_at) AS month, count(*) AS n
    FROM chat_messages WHERE sent_at IS NOT NULL GROUP BY ALL)
SELECT m.room_id, strftime(m.month, '%Y-%m') AS bucket_id, m.n AS message_rows,
       coalesce(p.n, 0) AS previous_rows, m.n / p.n AS growth,
       (sum(m.n) OVER (PARTITION BY m.room_id ORDER BY m.month))::BIGINT AS cumulative_rows,
       rank() OVER (PARTITION BY m.month ORDER BY m.n DESC) AS place
FROM months m LEFT JOIN months p ON p.room_id = m.room_id AND p.month = m.month - INTERVAL 1 MONTH
