SELECT lower(regexp_replace(term, ${parts/outer_space}, '', 'g')) AS term, max(score) AS score
FROM sentiment_lexicon
WHERE term IS NOT NULL AND score IS NOT NULL
GROUP BY 1
