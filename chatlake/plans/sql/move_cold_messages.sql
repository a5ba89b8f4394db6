SELECT *, CASE WHEN sent_at < ${parts/cutoff} THEN 'cold' ELSE 'hot' END AS tier,
       CASE WHEN tier = 'cold' THEN year(sent_at)::INT END AS year,
       CASE WHEN tier = 'cold' THEN month(sent_at)::INT END AS month
FROM bucketed_messages
