WITH active AS (
    SELECT user_id, date_trunc('month', sent_at) AS month, min(month) OVER (PARTITION BY user_id) AS first
    FROM (FROM bucketed_messages UNION ALL FROM archived_messages)
    WHERE user_id IS NOT NULL AND sent_at IS NOT NULL),
cohorts AS (SELECT first, count(DISTINCT user_id) AS cohort_users FROM active GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, date_diff('month', first, month) AS months_later,
       cohort_users, count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM active JOIN cohorts USING (first)
GROUP BY first, month, cohort_users
