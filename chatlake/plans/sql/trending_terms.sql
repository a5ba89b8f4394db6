WITH messages AS (FROM bucketed_messages WHERE sent_at IS NOT NULL),
weeks AS (
    SELECT date_trunc('week', sent_at)::DATE AS week_start, term,
           count(DISTINCT (room_id, bucket_id, message_id)) AS message_rows
    FROM (${parts/words}) GROUP BY ALL),
compared AS (
    SELECT w.*, coalesce(p.message_rows, 0) AS previous_rows,
           (w.message_rows + 1) / (previous_rows + 1) AS growth
    FROM weeks w LEFT JOIN weeks p ON p.term = w.term AND p.week_start = w.week_start - 7)
SELECT week_start, term,
       row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, message_rows DESC, term) AS place,
       message_rows, previous_rows, growth
FROM compared
WHERE message_rows >= 3 AND message_rows > previous_rows
QUALIFY place <= 10
