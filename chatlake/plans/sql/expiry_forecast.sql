WITH live AS (
    SELECT *, coalesce(expires_at::DATE, 'infinity') AS last_day FROM (${purge_expired_messages})),
partitions AS (SELECT max(last_day) AS last_day FROM live GROUP BY room_id, bucket_id)
SELECT expiry_day,
       (SELECT count(*) FROM live WHERE last_day = expiry_day) AS expiring_rows,
       (SELECT coalesce(sum(strlen(content)), 0) FROM live WHERE last_day = expiry_day)::BIGINT
           AS content_bytes,
       (SELECT count(*) FROM partitions WHERE last_day = expiry_day) AS emptied_partitions,
       (SELECT count(*) FROM live WHERE last_day > expiry_day) AS rows_left
FROM (SELECT DATE '2026-10-31' + n::INT AS expiry_day FROM range(31) days(n))
