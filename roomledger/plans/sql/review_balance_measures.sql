-- needs: stg_listings, stg_reviews, dim_listing
-- NULL-safe net sentiment, classified reviews and positive share per listing.
SELECT d.listing_id,
       coalesce(d.positive_reviews, 0) + coalesce(d.negative_reviews, 0) + coalesce(n.neutral_reviews, 0)
           AS classified_reviews,
       coalesce(d.positive_reviews, 0) - coalesce(d.negative_reviews, 0) AS net_sentiment,
       CASE WHEN d.total_reviews = 0 THEN NULL
            ELSE CAST(d.positive_reviews AS DOUBLE) / d.total_reviews END AS positive_share
FROM dim_listing AS d
LEFT JOIN (SELECT listing_id, count(*) FILTER (WHERE sentiment_category = 'Neutral') AS neutral_reviews
           FROM stg_reviews GROUP BY listing_id) AS n ON d.listing_id = n.listing_id
