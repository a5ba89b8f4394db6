WITH messages AS (FROM bucketed_messages WHERE sent_at IS NOT NULL),
months AS (
    SELECT room_id, date_trunc('month', sent_at) AS month, count(*) AS message_rows,
           count(*) FILTER (score > 0) AS positive_rows, count(*) FILTER (score < 0) AS negative_rows,
           count(*) FILTER (score = 0) AS neutral_rows, avg(score) AS mean_score
    FROM (${parts/scored_messages}) GROUP BY ALL)
SELECT m.room_id, strftime(m.month, '%Y-%m') AS sent_month, m.* EXCLUDE (room_id, month),
       p.mean_score AS previous_mean
FROM months m LEFT JOIN months p ON p.room_id = m.room_id AND p.month = m.month - INTERVAL 1 MONTH
