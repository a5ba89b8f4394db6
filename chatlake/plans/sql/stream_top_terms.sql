WITH messages AS (SELECT written_at::DATE AS write_day, content FROM (${parts/distinct_inserts}))
SELECT write_day, term, row_number() OVER (PARTITION BY write_day ORDER BY count(*) DESC, term) AS place,
       count(*) AS occurrences
FROM (${parts/words})
GROUP BY write_day, term
QUALIFY place <= 20
