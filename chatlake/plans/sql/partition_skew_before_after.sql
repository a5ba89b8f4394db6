WITH sizes AS (
    SELECT 'room' AS layout, count(*) AS n FROM chat_messages GROUP BY room_id
    UNION ALL
    SELECT 'room_month', count(*) FROM chat_messages GROUP BY room_id, strftime(sent_at, '%Y-%m')),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY layout ORDER BY n) AS pos,
           count(*) OVER (PARTITION BY layout) AS total
    FROM sizes)
SELECT layout, count(n) AS partition_count, min(n) AS min_rows, max(n) AS max_rows,
       min(n) FILTER (pos * 100 >= total * 50) AS p50_rows,
       min(n) FILTER (pos * 100 >= total * 99) AS p99_rows,
       max(n) / avg(n) AS max_over_avg, max(n) / sum(n) AS max_share
FROM (VALUES ('room'), ('room_month')) layouts(layout) LEFT JOIN ranked USING (layout)
GROUP BY layout
