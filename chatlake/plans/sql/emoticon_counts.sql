SELECT emoticon, count(*) AS occurrences,
       count(DISTINCT (room_id, bucket_id, message_id)) AS message_rows, count(DISTINCT room_id) AS rooms
FROM (SELECT *, unnest(regexp_extract_all(${parts/text_without_urls}, ${parts/emoticon})) AS emoticon
      FROM bucketed_messages)
GROUP BY emoticon
