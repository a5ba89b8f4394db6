WITH neighbours AS (
    SELECT unnest(raw[:-2]) AS first_token, unnest(raw[2:]) AS second_token
    FROM (SELECT ${parts/raw_tokens} AS raw FROM bucketed_messages)),
known AS (
    SELECT DISTINCT unnest(syllables[:-2]) AS first_token, unnest(syllables[2:]) AS second_token,
           true AS listed
    FROM (${parts/dictionary})),
pairs AS (
    SELECT first_token, second_token, count(*) AS occurrences
    FROM neighbours
    WHERE regexp_full_match(first_token, '\p{L}+') AND regexp_full_match(second_token, '\p{L}+')
    GROUP BY ALL)
SELECT first_token, second_token, occurrences,
       occurrences * sum(occurrences) OVER ()
           / (sum(occurrences) OVER (PARTITION BY first_token)
              * sum(occurrences) OVER (PARTITION BY second_token)) AS lift,
       listed IS NOT NULL AS in_dictionary
FROM pairs LEFT JOIN known USING (first_token, second_token)
QUALIFY occurrences >= 5 AND lift >= 20
