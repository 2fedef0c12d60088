-- needs: stg_listings, stg_reviews, dim_location
-- Views and reviews per city area and week, beside the reviews of the week 364 days before.
WITH weeks AS (SELECT DATE '2025-05-12' + CAST(7 * k AS INTEGER) AS week_start FROM range(26) AS r(k)),
grid AS (SELECT DISTINCT area_type, week_start FROM dim_location, weeks),
viewed AS (
    SELECT area_type, date_trunc('week', timezone('UTC', viewed_at)) AS week, count(DISTINCT view_id) AS views,
           count(DISTINCT v.listing_id) AS listings
    FROM listing_views AS v JOIN dim_location USING (listing_id) GROUP BY 1, 2
), reviewed AS (
    SELECT area_type, date_trunc('week', review_date) AS week, count(area_type) AS reviews
    FROM stg_reviews JOIN dim_location USING (listing_id) GROUP BY 1, 2
)
SELECT g.area_type, g.week_start, coalesce(v.views, 0) AS views, coalesce(v.listings, 0) AS viewed_listings,
       coalesce(r.reviews, 0) AS reviews, coalesce(b.reviews, 0) AS reviews_year_before
FROM grid AS g LEFT JOIN viewed AS v ON v.area_type = g.area_type AND v.week = g.week_start
LEFT JOIN reviewed AS r ON r.area_type = g.area_type AND r.week = g.week_start
LEFT JOIN reviewed AS b ON b.area_type = g.area_type AND b.week = g.week_start - 364
