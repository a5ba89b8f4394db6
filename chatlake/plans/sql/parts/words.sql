SELECT * FROM (${parts/tokens}) WHERE kind = 'word'
