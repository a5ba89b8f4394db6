SELECT DISTINCT regexp_extract_all(lower(entry), '[^_' || ${parts/white_space} || ']+') AS syllables
FROM compound_words
