-- needs: stg_reviews
-- Review counts per sentiment category for every reviewed listing.
SELECT listing_id,
       count(*) FILTER (WHERE sentiment_category = 'Positive') AS positive,
       count(*) FILTER (WHERE sentiment_category = 'Negative') AS negative,
       count(*) FILTER (WHERE sentiment_category = 'Neutral') AS neutral,
       count(*) FILTER (WHERE sentiment_category = 'Unknown') AS unknown,
       count(*) AS total
FROM stg_reviews
GROUP BY listing_id
