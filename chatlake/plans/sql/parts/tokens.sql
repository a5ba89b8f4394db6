-- Every raw token of the relation "messages", with its position and what cleaning makes of it.
SELECT *,
       CASE WHEN regexp_full_match(term, ${parts/emoticon}) THEN 'emoticon'
            WHEN term IN (SELECT term FROM (${load_stopwords})) THEN 'stopword'
            WHEN length(term) = 1 THEN 'short'
            ELSE 'word' END AS kind
FROM (SELECT * EXCLUDE (raw, content), unnest(raw) AS term, generate_subscripts(raw, 1) AS pos
      FROM (SELECT *, ${parts/raw_tokens} AS raw FROM messages))
