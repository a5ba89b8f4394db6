WITH expiring AS (
    SELECT *, expires_at - INTERVAL 6 MONTH AS shifted,
           CASE WHEN day(shifted) = day(expires_at) THEN shifted
                ELSE shifted - to_days(day(shifted)::INT - 28) END AS last_cutoff
    FROM (${purge_expired_messages}) WHERE expires_at IS NOT NULL),
judged AS (
    SELECT *, (sent_at IS NULL OR sent_at >= last_cutoff) AND NOT EXISTS (
        FROM archived_messages a WHERE a.room_id = e.room_id AND a.message_id = e.message_id) AS at_risk
    FROM expiring e)
SELECT room_id, bucket_id, count(*) AS expiring_rows, count(*) FILTER (at_risk) AS at_risk_rows,
       min(expires_at) FILTER (at_risk) AS first_loss_at
FROM judged
GROUP BY room_id, bucket_id
HAVING at_risk_rows > 0
