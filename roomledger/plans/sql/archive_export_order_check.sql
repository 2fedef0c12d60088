-- Archive reviews exported earlier than the review with the next smaller id.
SELECT * FROM (
    SELECT review_id, exported_at, lag(review_id) OVER by_id AS previous_review_id,
           lag(exported_at) OVER by_id AS previous_exported_at
    FROM raw_reviews_archive WINDOW by_id AS (ORDER BY review_id)
) AS ordered WHERE exported_at < previous_exported_at
