SELECT room_id, count(*) AS replies, avg(wait) AS mean_wait,
       min(wait) FILTER (pos * 100 >= total * 50) AS p50_wait,
       min(wait) FILTER (pos * 100 >= total * 90) AS p90_wait
FROM (SELECT room_id, wait_us / 1000000 AS wait, count(*) OVER (PARTITION BY room_id) AS total,
             row_number() OVER (PARTITION BY room_id ORDER BY wait_us) AS pos
      FROM (${parts/replies}))
GROUP BY room_id
