-- needs: stg_hosts, stg_listings, stg_reviews
-- Rows of each staged table that pass all of its checks, and rows that don't.
WITH hosts AS (
    SELECT host_id, host_name IS NOT NULL AND host_created_at IS NOT NULL AND days_as_host >= 0 AS good FROM stg_hosts
), listings AS (
    SELECT listing_id, coalesce(listing_name IS NOT NULL AND price >= 0 AND minimum_nights BETWEEN 1 AND 365, FALSE)
           AND host_id IN (SELECT host_id FROM hosts WHERE good) AS good
    FROM stg_listings
), reviews AS (
    SELECT reviewer_name IS NOT NULL AND listing_id IN (SELECT listing_id FROM listings WHERE good) AS good FROM stg_reviews
), marked AS (
    SELECT 'stg_hosts' AS model_name, good FROM hosts UNION ALL SELECT 'stg_listings', good FROM listings
    UNION ALL SELECT 'stg_reviews', good FROM reviews
)
SELECT model_name, count(good) AS rows_staged, count(good) FILTER (good) AS rows_published,
       count(model_name) - count(good) FILTER (good) AS rows_quarantined
FROM (SELECT model_name, coalesce(good, FALSE) AS good FROM marked) AS m GROUP BY model_name
