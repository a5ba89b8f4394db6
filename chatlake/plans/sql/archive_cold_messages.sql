SELECT *, year(sent_at)::INT AS year, month(sent_at)::INT AS month
FROM bucketed_messages
WHERE sent_at < ${parts/cutoff}
