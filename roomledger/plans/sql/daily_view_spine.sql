-- Views and listings for every day from 2025-05-01 to 2025-11-15.
WITH spine AS (
    SELECT CAST(d AS DATE) AS date_day
    FROM range(DATE '2025-05-01', DATE '2025-11-16', INTERVAL 1 DAY) AS t(d)
), daily AS (
    SELECT CAST(timezone('UTC', viewed_at) AS DATE) AS date_day,
           count(DISTINCT view_id) AS views, count(DISTINCT listing_id) AS listings
    FROM listing_views GROUP BY 1
)
SELECT s.date_day, coalesce(d.views, 0) AS views, coalesce(d.listings, 0) AS listings,
       coalesce(d.views, 0) = 0 AS is_gap
FROM spine AS s LEFT JOIN daily AS d ON s.date_day = d.date_day
