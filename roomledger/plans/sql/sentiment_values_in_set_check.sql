-- Raw sentiment labels outside the accepted set, NULL included, with row counts.
SELECT sentiment, count(*) AS rows
FROM raw_reviews
WHERE sentiment IS NULL OR sentiment NOT IN ('positive', 'negative', 'neutral')
GROUP BY sentiment
