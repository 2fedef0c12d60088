-- needs: stg_reviews
-- Recent days whose change in logged review volume is unlike those of the seven days before.
WITH daily AS (
    SELECT review_date, count(review_date) AS reviews, lag(count(review_date)) OVER (ORDER BY review_date) AS previous_reviews
    FROM stg_reviews GROUP BY review_date
), changes AS (SELECT *, ln(reviews) - ln(coalesce(previous_reviews, 1)) AS change FROM daily
), scored AS (
    SELECT *, avg(change) OVER week AS mean, stddev_samp(change) OVER week AS deviation
    FROM changes WINDOW week AS (ORDER BY review_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT review_date, reviews, previous_reviews, (change - mean) / deviation AS z_score
FROM scored WHERE deviation > 0 AND abs((change - mean) / deviation) > 3
  AND review_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-14'
