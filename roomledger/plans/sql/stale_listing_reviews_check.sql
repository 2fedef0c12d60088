-- needs: stg_reviews
-- Listings whose latest staged review is more than a year before as_of.
SELECT listing_id, max(review_date) AS last_review_date
FROM stg_reviews GROUP BY listing_id
HAVING CAST(max(review_date) AS TIMESTAMP) < TIMESTAMP '2025-11-15 12:00:00' - INTERVAL 365 DAY
