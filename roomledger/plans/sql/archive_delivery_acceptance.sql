-- Every expectation about an archive delivery, each measured by a query of its own.
WITH total AS (SELECT count(*) AS n FROM raw_reviews_archive),
broken AS (
  SELECT 'listing given' AS expectation, 'listing_id' AS column_name, 0.05 AS most, count(*) AS failures
  FROM raw_reviews_archive WHERE listing_id IS NULL
  UNION ALL SELECT 'rating from 1 to 5', 'rating', 0, count(*)
  FROM raw_reviews_archive WHERE rating NOT BETWEEN 1 AND 5
  UNION ALL SELECT 'sentiment in set', 'sentiment', 0.2, count(*)
  FROM raw_reviews_archive WHERE sentiment IS NULL OR sentiment NOT IN ('positive', 'neutral', 'negative')
  UNION ALL SELECT 'rating fits sentiment', 'rating', 0.1, count(*)
  FROM raw_reviews_archive
  WHERE NOT coalesce((sentiment = 'negative' AND rating IN (1, 2, 3)) OR (sentiment = 'neutral' AND rating IN (2, 3, 4))
                     OR (sentiment = 'positive' AND rating IN (3, 4, 5)), TRUE)
  UNION ALL SELECT 'exported after review', 'exported_at', 0.01, count(*)
  FROM raw_reviews_archive WHERE exported_at < CAST(review_date AS TIMESTAMP)
  UNION ALL SELECT 'no placeholder', 'comments', 0.01, count(*)
  FROM raw_reviews_archive WHERE comments IN ('', '-', '.', 'n/a', 'NULL')
  UNION ALL SELECT 'no addresses', 'comments', 0.01, count(*)
  FROM raw_reviews_archive WHERE regexp_matches(comments, '(?i)https?://|\bwww\.|\S@\S+\.\S')
  UNION ALL SELECT 'no markup', 'comments', 0, count(*)
  FROM raw_reviews_archive WHERE contains(comments, '<br') OR contains(comments, '&amp;') OR contains(comments, '&#')
  UNION ALL SELECT 'trimmed', 'reviewer', 0, count(*)
  FROM raw_reviews_archive WHERE regexp_matches(reviewer, '^\s|\s$')
  UNION ALL SELECT 'has a letter', 'reviewer', 0.01, count(*)
  FROM raw_reviews_archive WHERE NOT regexp_matches(reviewer, '\p{L}')
), measured AS (
  SELECT expectation, column_name, failures, failures / nullif(n, 0) AS value, NULL AS least, most FROM broken, total
  UNION ALL SELECT 'rows delivered', 'review_id', NULL, n, 1, NULL FROM total
  UNION ALL SELECT 'share of distinct ids', 'review_id', NULL, count(DISTINCT review_id) / count(review_id), 1, 1
  FROM raw_reviews_archive
  UNION ALL SELECT 'share with a rating', 'rating', NULL, count(rating) / count(*), 0.8, NULL FROM raw_reviews_archive
  UNION ALL SELECT 'mean rating', 'rating', NULL, avg(rating), 3, 4.8 FROM raw_reviews_archive
  UNION ALL SELECT 'deviation of ratings', 'rating', NULL, stddev_samp(rating), 0.1, 2 FROM raw_reviews_archive
  UNION ALL SELECT 'longest comment', 'comments', NULL, max(length(comments)), NULL, 10000 FROM raw_reviews_archive
)
SELECT *, (least IS NULL OR value IS NULL OR value >= least) AND (most IS NULL OR value IS NULL OR value <= most)
          AS accepted
FROM measured
