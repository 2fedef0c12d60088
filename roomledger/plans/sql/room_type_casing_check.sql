-- Raw room types that differ from another value only by case.
WITH v AS (SELECT DISTINCT room_type FROM raw_listings WHERE room_type IS NOT NULL),
     g AS (SELECT lower(room_type) AS lowered, count(*) AS variants FROM v GROUP BY 1 HAVING count(*) > 1)
SELECT v.room_type, g.lowered, g.variants FROM v JOIN g ON lower(v.room_type) = g.lowered
