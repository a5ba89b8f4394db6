WITH RECURSIVE messages AS (FROM bucketed_messages),
pairs AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT room_id, bucket_id, message_id, term FROM (${parts/kept_tokens}))
    QUALIFY count(*) OVER (PARTITION BY term) >= 5),
spread(step, term, is_seed, message_rows, positivity, negativity) AS (
    SELECT 0, term, score IS NOT NULL, count(*),
           coalesce(score > 0, false)::DOUBLE, coalesce(score < 0, false)::DOUBLE
    FROM pairs LEFT JOIN (${parts/lexicon}) USING (term) GROUP BY term, score
    UNION ALL
    SELECT step + 1, term, is_seed, count(*),
           avg(CASE WHEN is_seed THEN positivity ELSE row_positivity END),
           avg(CASE WHEN is_seed THEN negativity ELSE row_negativity END)
    FROM (SELECT *, avg(positivity) OVER message AS row_positivity,
                 avg(negativity) OVER message AS row_negativity
          FROM pairs JOIN spread USING (term) WHERE step < 5
          WINDOW message AS (PARTITION BY room_id, bucket_id, message_id))
    GROUP BY step, term, is_seed)
SELECT term, message_rows, positivity, negativity FROM spread WHERE step = 5 AND NOT is_seed
