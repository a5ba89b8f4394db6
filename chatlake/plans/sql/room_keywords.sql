WITH messages AS (FROM bucketed_messages),
counts AS (
    SELECT room_id, term, count(*) AS occurrences, count(*) OVER (PARTITION BY term) AS rooms_with_term,
           count(DISTINCT room_id) OVER () AS all_rooms
    FROM (${parts/words}) GROUP BY room_id, term),
scored AS (
    SELECT *, occurrences * ln(all_rooms / rooms_with_term) AS score
    FROM counts WHERE rooms_with_term < all_rooms)
SELECT room_id, term, row_number() OVER (PARTITION BY room_id ORDER BY round(score, 6) DESC, term) AS place,
       occurrences, rooms_with_term, score
FROM scored
QUALIFY place <= 10
