SELECT written_at::DATE AS write_day, device, count(*) AS writes,
       count(*) FILTER (sent_at IS NULL) AS untimed,
       count(*) FILTER (sent_at > written_at) AS ahead,
       count(*) FILTER (sent_at < written_at - INTERVAL 1 HOUR) AS late,
       count(*) FILTER (sent_at < date_trunc('month', written_at)) AS past_bucket,
       max(epoch_us(written_at) - epoch_us(sent_at)) AS max_lag_us
FROM (${parts/distinct_inserts})
GROUP BY ALL
