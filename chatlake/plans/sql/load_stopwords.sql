SELECT lower(regexp_replace(raw_line, ${parts/outer_space}, '', 'g')) AS term, count(*) AS line_count
FROM stopword_lines
GROUP BY 1
HAVING term <> ''
