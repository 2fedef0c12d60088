-- Review counts per listing and month that differ between feed and archive.
WITH live AS (
    SELECT listing_id, CAST(date_trunc('month', timezone('UTC', date)) AS DATE) AS review_month, count(*) AS n
    FROM raw_reviews WHERE date IS NOT NULL GROUP BY 1, 2
), archive AS (
    SELECT listing_id, CAST(date_trunc('month', review_date) AS DATE) AS review_month, count(*) AS n
    FROM raw_reviews_archive GROUP BY 1, 2
)
SELECT coalesce(l.listing_id, a.listing_id) AS listing_id,
       coalesce(l.review_month, a.review_month) AS review_month,
       coalesce(l.n, 0) AS live_rows, coalesce(a.n, 0) AS archive_rows,
       abs(coalesce(l.n, 0) - coalesce(a.n, 0)) AS difference
FROM live AS l FULL JOIN archive AS a
  ON l.listing_id IS NOT DISTINCT FROM a.listing_id AND l.review_month = a.review_month
WHERE coalesce(l.n, 0) <> coalesce(a.n, 0)
