SELECT coalesce(month, year, 'all') AS period, count(*) AS message_rows,
       count(DISTINCT room_id) AS rooms, count(DISTINCT user_id) AS users,
       count(*) FILTER (is_edited) AS edited_rows,
       coalesce(sum(strlen(content)), 0)::BIGINT AS content_bytes
FROM (SELECT *, strftime(sent_at, '%Y') AS year, strftime(sent_at, '%Y-%m') AS month
      FROM archived_messages)
GROUP BY ROLLUP (year, month)
