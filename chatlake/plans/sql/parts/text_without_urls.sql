regexp_replace(lower(coalesce(content, '')), ${parts/url}, '', 'g')
