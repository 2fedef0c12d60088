-- needs: stg_listings, stg_reviews
-- Staged rows outside the declared ranges.
SELECT 'stg_listings' AS model_name, 'price' AS column_name, listing_id AS record_key,
       CAST(price AS VARCHAR) AS value, 'warn' AS severity
FROM stg_listings WHERE price < 0 OR price > 50000
UNION ALL
SELECT 'stg_listings', 'minimum_nights', listing_id, CAST(minimum_nights AS VARCHAR), 'error'
FROM stg_listings WHERE minimum_nights < 1 OR minimum_nights > 365
UNION ALL
SELECT 'stg_reviews', 'review_length', listing_id, CAST(review_length AS VARCHAR), 'error'
FROM stg_reviews WHERE review_length < 1 OR review_length > 10000
