-- (listing, review count) pairs present in only one of feed and archive.
WITH live AS (
    SELECT listing_id, count(*) AS rows FROM raw_reviews WHERE listing_id IS NOT NULL GROUP BY 1
), archive AS (
    SELECT listing_id, count(*) AS rows FROM raw_reviews_archive WHERE listing_id IS NOT NULL GROUP BY 1
)
SELECT listing_id, rows, 'live' AS side FROM (SELECT * FROM live EXCEPT SELECT * FROM archive) AS a
UNION ALL
SELECT listing_id, rows, 'archive' AS side FROM (SELECT * FROM archive EXCEPT SELECT * FROM live) AS b
