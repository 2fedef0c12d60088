-- Repeated raw (listing, date, reviewer) tuples.
SELECT listing_id, date, reviewer_name, count(*) AS n_records
FROM raw_reviews
WHERE NOT (listing_id IS NULL AND date IS NULL AND reviewer_name IS NULL)
GROUP BY listing_id, date, reviewer_name
HAVING count(*) > 1
