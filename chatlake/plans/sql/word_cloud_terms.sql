SELECT word AS term, row_number() OVER (ORDER BY count(*) DESC, word) AS place,
       count(*) AS occurrences, count(*) / max(count(*)) OVER () AS weight
FROM (${parts/segmented_words})
WHERE NOT regexp_full_match(word, ${parts/emoticon})
GROUP BY word
QUALIFY place <= 200
