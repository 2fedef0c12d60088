-- needs: stg_reviews
-- Staged reviews, and the latest archived version of those that the live feed lacks.
WITH old AS (
    SELECT *, lower(trim(reviewer, ' ')) AS who FROM raw_reviews_archive
    WHERE listing_id IS NOT NULL AND review_date IS NOT NULL AND trim(comments, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY listing_id, review_date, who ORDER BY exported_at DESC, review_id DESC) = 1
)
SELECT NULL AS review_id, listing_id, review_date, reviewer_name, review_comments, sentiment_category, 'live' AS source
FROM stg_reviews
UNION ALL
SELECT review_id, listing_id, review_date, trim(reviewer, ' '), trim(comments, ' '),
       CASE lower(trim(sentiment, ' ')) WHEN 'positive' THEN 'Positive' WHEN 'negative' THEN 'Negative'
                                        WHEN 'neutral' THEN 'Neutral' ELSE 'Unknown' END, 'archive'
FROM old
WHERE NOT EXISTS (SELECT 1 FROM stg_reviews AS r WHERE r.listing_id = old.listing_id AND r.review_date = old.review_date
                  AND lower(trim(r.reviewer_name, ' ')) IS NOT DISTINCT FROM old.who)
