WITH messages AS (
    SELECT * FROM (${parts/rekeyed_writes})
    QUALIFY row_number() OVER (PARTITION BY room_id, message_id
                               ORDER BY written_at DESC, write_id DESC) = 1)
SELECT room_id, date_trunc('hour', sent_at) AS window_start, count(*) AS messages,
       count(*) FILTER (score > 0) AS positives, count(*) FILTER (score < 0) AS negatives,
       sum(score)::BIGINT AS score_sum
FROM (${parts/scored_messages})
GROUP BY ALL
