WITH flagged AS (
    SELECT *, coalesce(sent_at > lag(sent_at) OVER (PARTITION BY room_id ORDER BY sent_at)
                                 + INTERVAL 30 MINUTE, true) AS opens
    FROM bucketed_messages WHERE sent_at IS NOT NULL)
SELECT room_id, session_no, min(sent_at) AS started_at, max(sent_at) AS ended_at,
       count(*) AS message_rows, count(DISTINCT user_id) AS users
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY room_id ORDER BY sent_at) AS session_no
      FROM flagged)
GROUP BY ALL
