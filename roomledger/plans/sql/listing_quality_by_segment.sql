-- needs: stg_listings, stg_reviews, dim_listing
-- Listings, reviews and quality per room type and price band.
SELECT room_type, price_category, count(*) AS listings,
       count(*) FILTER (WHERE is_bookable) AS bookable_listings,
       sum(total_reviews) AS total_reviews,
       avg(CAST(listing_quality_score AS DOUBLE)) AS avg_quality_score,
       avg(CAST(positive_review_rate AS DOUBLE)) AS avg_positive_review_rate,
       max(listing_quality_score) AS max_quality_score,
       avg(CAST(price AS DOUBLE)) AS avg_price
FROM dim_listing GROUP BY room_type, price_category
