WITH messages AS (FROM bucketed_messages),
kinds AS (
    SELECT room_id, bucket_id, message_id, messages.msg_type, content, count(kind) AS raw,
           count(*) FILTER (kind = 'emoticon') AS emoticon, count(*) FILTER (kind = 'stopword') AS stopword,
           count(*) FILTER (kind = 'short') AS short, count(*) FILTER (kind = 'word') AS word
    FROM messages LEFT JOIN (${parts/tokens}) USING (room_id, bucket_id, message_id)
    GROUP BY ALL)
SELECT msg_type, count(*) AS message_rows, count(*) FILTER (emoticon + word = 0) AS empty_rows,
       sum(len(regexp_extract_all(lower(coalesce(content, '')), ${parts/url})))::BIGINT AS urls,
       sum(raw)::BIGINT AS raw_tokens, sum(emoticon)::BIGINT AS emoticons,
       sum(stopword)::BIGINT AS stopword_tokens, sum(short)::BIGINT AS short_tokens,
       sum(word)::BIGINT AS kept_words
FROM kinds
GROUP BY msg_type
