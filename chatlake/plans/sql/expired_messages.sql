SELECT *, written_at + INTERVAL 30 DAY AS expired_at
FROM bucketed_messages
WHERE expired_at <= ${parts/run_time}
