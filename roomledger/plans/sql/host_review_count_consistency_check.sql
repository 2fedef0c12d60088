-- needs: stg_hosts, stg_listings, stg_reviews
-- Hosts with reviews that share a date, or have no known sentiment.
SELECT h.host_id, count(DISTINCT r.review_date) AS total_reviews,
       count(r.listing_id) FILTER (r.sentiment_category <> 'Unknown') AS classified_reviews,
       count(r.listing_id) AS listing_reviews,
       count(r.listing_id) - count(DISTINCT r.review_date) AS uncounted_reviews,
       count(r.listing_id) FILTER (r.sentiment_category = 'Unknown') AS unclassified_reviews
FROM stg_hosts AS h JOIN stg_listings AS l ON l.host_id = h.host_id JOIN stg_reviews AS r ON r.listing_id = l.listing_id
GROUP BY h.host_id
HAVING uncounted_reviews <> 0 OR unclassified_reviews <> 0
