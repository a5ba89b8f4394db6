WITH leaders AS (
    SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) AS place
    FROM bucketed_messages WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY place <= 15),
cells AS (
    SELECT user_id, cell // 24 + 1 AS weekday, cell % 24 AS hour_of_day, place
    FROM (SELECT *, unnest(range(168)) AS cell FROM leaders))
SELECT cells.*, count(sent_at) AS cnt
FROM cells LEFT JOIN bucketed_messages m
    ON m.user_id = cells.user_id AND isodow(sent_at) = weekday AND hour(sent_at) = hour_of_day
GROUP BY ALL
