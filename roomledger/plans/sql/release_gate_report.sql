-- needs: stg_hosts, stg_listings, stg_reviews
-- Failures of the release checks and what they mean for the release.
WITH bookable AS (SELECT * FROM stg_listings WHERE is_bookable),
recent AS (SELECT * FROM stg_reviews WHERE review_date BETWEEN DATE '2025-10-16' AND DATE '2025-11-15'),
report AS (
    SELECT 'price_range' AS check_name, count(listing_id) AS rows_checked, count(listing_id) FILTER (price > 50000) AS failures,
           0 AS warn, NULL AS error FROM bookable
    UNION ALL SELECT 'known_owner', count(listing_id), count(DISTINCT host_id) FILTER (
        host_id NOT IN (SELECT host_id FROM stg_hosts)), 0, 100 FROM bookable
    UNION ALL SELECT 'known_listing', count(listing_id), count(DISTINCT listing_id) FILTER (
        listing_id NOT IN (SELECT listing_id FROM stg_listings)), 0, 100 FROM recent
    UNION ALL SELECT 'repeated_review', count(listing_id),
        count(listing_id) - (SELECT count(n) FROM (SELECT count(listing_id) AS n FROM recent
                                                   GROUP BY listing_id, review_date, reviewer_name) AS g), 10, 1000 FROM recent
)
SELECT check_name, rows_checked, failures,
       CASE WHEN failures > error THEN 'error' WHEN failures > warn THEN 'warn' ELSE 'pass' END AS status
FROM report
