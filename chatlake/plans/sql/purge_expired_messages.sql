SELECT *, written_at + INTERVAL 30 DAY AS expires_at
FROM bucketed_messages
WHERE expires_at IS NULL OR expires_at > ${parts/run_time}
