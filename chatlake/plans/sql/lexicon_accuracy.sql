WITH judgements AS (
    SELECT room_id, bucket_id, message_id, arg_max(sentiment, label_id) AS judged
    FROM sentiment_labels WHERE sentiment IN ('positive', 'neutral', 'negative') GROUP BY ALL),
outcomes AS (
    SELECT judged, sentiment AS predicted, message_id
    FROM judgements JOIN (${message_sentiment}) USING (room_id, bucket_id, message_id)),
cells AS (
    SELECT judged, unnest(['positive', 'neutral', 'negative']) AS predicted
    FROM (SELECT unnest(['positive', 'neutral', 'negative']) AS judged))
SELECT *, message_rows / nullif(sum(message_rows) OVER (PARTITION BY judged), 0) AS share_of_judged,
       message_rows / nullif(sum(message_rows) OVER (PARTITION BY predicted), 0) AS share_of_predicted
FROM (SELECT judged, predicted, count(message_id) AS message_rows
      FROM cells LEFT JOIN outcomes USING (judged, predicted) GROUP BY ALL)
