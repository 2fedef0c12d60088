-- needs: stg_listings, stg_reviews
-- Distinct review listing ids with no staged listing.
SELECT DISTINCT r.listing_id AS child_key,
       'Referential integrity violation: listing_id not found in stg_listings' AS error_message
FROM stg_reviews AS r
WHERE r.listing_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_listings AS l WHERE l.listing_id = r.listing_id)
