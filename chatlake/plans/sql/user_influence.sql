WITH RECURSIVE replies AS MATERIALIZED (${parts/replies}),
users AS MATERIALIZED (
    SELECT user_id, count(*) OVER () AS n,
           (SELECT count(*) FROM replies r WHERE r.user_id = u.user_id) AS replies_sent,
           (SELECT count(*) FROM replies r WHERE r.replied_to = u.user_id) AS replies_received
    FROM (SELECT DISTINCT user_id FROM bucketed_messages WHERE user_id IS NOT NULL) u),
ranks(step, user_id, influence) AS (
    SELECT 0, user_id, 1 / n FROM users
    UNION ALL
    SELECT step + 1, user_id,
           0.15 / n + 0.85 * (coalesce(received, 0)
                              + sum(CASE WHEN replies_sent = 0 THEN influence ELSE 0 END) OVER () / n)
    FROM ranks
    JOIN users USING (user_id)
    LEFT JOIN (SELECT replied_to AS user_id, sum(influence / replies_sent) AS received
               FROM replies JOIN ranks USING (user_id) JOIN users USING (user_id)
               GROUP BY replied_to) USING (user_id)
    WHERE step < 20)
SELECT user_id, replies_sent, replies_received, influence
FROM ranks JOIN users USING (user_id)
WHERE step = 20
