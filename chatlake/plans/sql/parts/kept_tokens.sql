SELECT * FROM (${parts/tokens}) WHERE kind IN ('emoticon', 'word')
