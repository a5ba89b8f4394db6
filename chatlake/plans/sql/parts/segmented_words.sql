WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, room_id, bucket_id, message_id, ${parts/raw_tokens} AS raw
    FROM bucketed_messages),
tokens AS (SELECT text_no, unnest(raw) AS token, generate_subscripts(raw, 1) AS pos FROM texts),
entries AS (
    SELECT syllables, unnest(syllables) AS token, generate_subscripts(syllables, 1) AS part
    FROM (${parts/dictionary}) WHERE len(syllables) >= 2),
matches AS (
    SELECT text_no, pos - part + 1 AS start, syllables
    FROM tokens JOIN entries USING (token)
    WHERE NOT regexp_full_match(token, ${parts/emoticon})
    GROUP BY text_no, start, syllables HAVING count(*) = len(syllables)),
longest AS MATERIALIZED (
    SELECT text_no, start, start + max(len(syllables)) AS after FROM matches GROUP BY text_no, start),
successors AS MATERIALIZED (
    SELECT m.text_no, m.start, next.start AS next_start, next.after AS next_after
    FROM longest m ASOF JOIN longest next ON m.text_no = next.text_no AND m.after <= next.start),
chosen(text_no, start, after) AS (
    SELECT text_no, min(start), arg_min(after, start) FROM longest GROUP BY text_no
    UNION ALL
    SELECT text_no, next_start, next_after FROM chosen JOIN successors USING (text_no, start)),
words AS (
    SELECT text_no, coalesce(start, pos) AS word_at, count(*) AS parts,
           string_agg(token, '_' ORDER BY pos) AS word, string_agg(token, ' ' ORDER BY pos) AS spaced
    FROM tokens
    LEFT JOIN (SELECT text_no, start, unnest(range(start, after)) AS pos FROM chosen) USING (text_no, pos)
    GROUP BY text_no, word_at),
stopwords AS (SELECT term FROM (${load_stopwords}))
SELECT room_id, bucket_id, message_id, word_at, parts, word
FROM words JOIN texts USING (text_no)
WHERE regexp_full_match(word, ${parts/emoticon})
   OR (length(word) > 1 AND word NOT IN (FROM stopwords) AND spaced NOT IN (FROM stopwords))
