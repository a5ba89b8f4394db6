WITH placed AS (
    SELECT room_id, sent_at, row_number() OVER (PARTITION BY room_id ORDER BY sent_at DESC) AS place
    FROM chat_messages WHERE sent_at IS NOT NULL),
periods AS (
    SELECT *, date_trunc(grain, sent_at) AS period
    FROM (SELECT *, unnest(['year', 'month', 'week', 'day', 'hour']) AS grain FROM placed)),
sizes AS (
    SELECT grain, count(*) AS partition_count, max(n) AS max_rows,
           count(*) FILTER (n = 1) AS single_row_partitions
    FROM (SELECT grain, count(*) AS n FROM periods GROUP BY grain, room_id, period)
    GROUP BY grain),
reads AS (
    SELECT grain, avg(n) AS mean_buckets_read, max(n) AS max_buckets_read
    FROM (SELECT grain, count(DISTINCT period) AS n FROM periods WHERE place <= 50
          GROUP BY grain, room_id)
    GROUP BY grain)
SELECT * FROM sizes JOIN reads USING (grain)
