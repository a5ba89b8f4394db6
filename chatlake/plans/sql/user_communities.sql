WITH RECURSIVE frequent AS (
    SELECT user_id, replied_to FROM (${parts/replies}) GROUP BY ALL HAVING count(*) >= 2),
links AS (FROM frequent INTERSECT SELECT replied_to, user_id FROM frequent),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM bucketed_messages WHERE user_id IS NOT NULL
    UNION
    SELECT replied_to, origin FROM reached JOIN links USING (user_id) WHERE origin < replied_to)
SELECT user_id, community_id, count(*) OVER (PARTITION BY community_id) AS community_size,
       (SELECT count(*) FROM links WHERE links.user_id = members.user_id) AS partners
FROM (SELECT user_id, min(origin) AS community_id FROM reached GROUP BY user_id) members
