-- Distinct reviewed listings and rows of feed and archive.
SELECT l.live_listings, a.archive_listings, l.live_rows, a.archive_rows,
       l.live_listings = a.archive_listings AS listings_equal,
       l.live_rows = a.archive_rows * 1 AS rows_equal
FROM (SELECT count(DISTINCT listing_id) AS live_listings, count(*) AS live_rows FROM raw_reviews) AS l,
     (SELECT count(DISTINCT listing_id) AS archive_listings, count(*) AS archive_rows
      FROM raw_reviews_archive) AS a
