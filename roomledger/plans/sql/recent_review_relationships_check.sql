-- needs: stg_listings, stg_reviews
-- Reviews from 2025 onwards whose listing is not a bookable staged listing.
SELECT r.listing_id, r.review_date, r.reviewer_name
FROM stg_reviews AS r
WHERE r.review_date >= DATE '2025-01-01' AND r.listing_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_listings AS l WHERE l.is_bookable AND l.listing_id = r.listing_id)
