-- needs: stg_listings, stg_reviews
-- Staged reviews dated in the future or before their listing was created.
SELECT r.listing_id, r.review_date, r.reviewer_name, l.listing_created_at,
       CASE WHEN r.review_date > DATE '2025-11-15' THEN 'Future review date'
            ELSE 'Review before listing creation' END AS issue
FROM stg_reviews AS r JOIN stg_listings AS l ON r.listing_id = l.listing_id
WHERE r.review_date > DATE '2025-11-15'
   OR r.review_date < CAST(timezone('UTC', l.listing_created_at) AS DATE)
