SELECT * REPLACE (${parts/run_time} AS written_at) FROM (${parts/rekeyed_source})
