WITH runs AS (
    SELECT ${parts/run_time} + to_days(n::INT) AS run_time, run_time - INTERVAL 6 MONTH AS shifted,
           CASE WHEN day(shifted) = day(run_time) THEN shifted
                ELSE shifted - to_days(day(shifted)::INT - 28) END AS cutoff
    FROM range(182) days(n))
SELECT run_time::DATE AS run_date, cutoff, count(room_id) AS cold_rows,
       count(DISTINCT room_id) AS cold_rooms, coalesce(sum(strlen(content)), 0)::BIGINT AS content_bytes
FROM runs LEFT JOIN bucketed_messages ON sent_at < cutoff
GROUP BY ALL
