-- Distinct raw room types, most frequent first.
SELECT room_type, rows,
       CAST(row_number() OVER (ORDER BY rows DESC, room_type ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT room_type, count(*) AS rows FROM raw_listings GROUP BY room_type) AS counts
