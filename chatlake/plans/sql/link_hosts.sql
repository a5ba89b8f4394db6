SELECT rtrim(regexp_extract(regexp_replace(regexp_replace(url, '^https?://', ''), '^www\.', ''),
                            '^[a-z0-9.-]*'), '.') AS host,
       count(*) AS links, count(DISTINCT (room_id, bucket_id, message_id)) AS message_rows,
       count(DISTINCT room_id) AS rooms
FROM (SELECT *, unnest(regexp_extract_all(lower(content), ${parts/url})) AS url FROM bucketed_messages)
GROUP BY host
HAVING host <> ''
