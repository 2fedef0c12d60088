-- needs: stg_listings, stg_reviews
-- Repeated (listing_id, listing_name) and (listing_id, review_date, reviewer_name) tuples.
SELECT 'stg_listings' AS model_name, listing_id, listing_name, CAST(NULL AS DATE) AS review_date,
       CAST(NULL AS VARCHAR) AS reviewer_name, count(*) AS n_records
FROM stg_listings GROUP BY listing_id, listing_name HAVING count(*) > 1
UNION ALL
SELECT 'stg_reviews', listing_id, CAST(NULL AS VARCHAR), review_date, reviewer_name, count(*)
FROM stg_reviews GROUP BY listing_id, review_date, reviewer_name HAVING count(*) > 1
