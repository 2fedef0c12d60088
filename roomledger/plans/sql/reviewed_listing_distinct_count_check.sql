-- needs: stg_listings, stg_reviews
-- Distinct reviewed listings against staged listings.
SELECT r.n AS reviewed_listings, l.n AS staged_listings, r.n = l.n AS passed
FROM (SELECT count(DISTINCT listing_id) AS n FROM stg_reviews) AS r,
     (SELECT count(DISTINCT listing_id) AS n FROM stg_listings) AS l
