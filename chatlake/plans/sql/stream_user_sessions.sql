WITH flagged AS (
    SELECT *, coalesce(sent_at > lag(sent_at) OVER (PARTITION BY user_id ORDER BY sent_at)
                                 + INTERVAL 30 MINUTE, true) AS opens
    FROM (${parts/distinct_inserts}) WHERE user_id IS NOT NULL AND sent_at IS NOT NULL)
SELECT user_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS writes,
       count(DISTINCT room_id) AS rooms
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY sent_at) AS session_no
      FROM flagged)
GROUP BY user_id, session_no
