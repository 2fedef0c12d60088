-- Distinct review identities found in only one of feed and archive.
WITH live AS (
    SELECT DISTINCT listing_id, CAST(timezone('UTC', date) AS DATE) AS review_day,
           trim(reviewer_name, ' ') AS reviewer FROM raw_reviews
), archive AS (
    SELECT DISTINCT listing_id, review_date AS review_day, reviewer FROM raw_reviews_archive
)
SELECT *, 'a_minus_b' AS which FROM (SELECT * FROM live EXCEPT SELECT * FROM archive) AS a
UNION ALL
SELECT *, 'b_minus_a' AS which FROM (SELECT * FROM archive EXCEPT SELECT * FROM live) AS b
