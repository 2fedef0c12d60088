-- needs: stg_reviews
-- Calendar attributes and offsets of each staged review date.
SELECT listing_id, review_date,
       CAST(isodow(review_date) AS INTEGER) AS iso_day_of_week,
       CAST(date_trunc('week', review_date) AS DATE) AS week_start,
       CAST(date_trunc('week', review_date) AS DATE) + 6 AS week_end,
       CAST(week(review_date) AS INTEGER) AS iso_week_of_year,
       strftime(review_date, '%a') AS day_name_short,
       strftime(review_date, '%B') AS month_name,
       CAST(dayofyear(review_date) AS INTEGER) AS day_of_year,
       CAST(date_trunc('month', review_date) AS DATE) AS month_start,
       CAST(date_trunc('month', review_date) - INTERVAL 1 YEAR AS DATE) AS prior_year_month_start,
       review_date - 364 AS prior_year_week_date,
       CAST(DATE '2025-11-15' - review_date AS INTEGER) AS days_since,
       CAST((2025 - year(review_date)) * 12 + 11 - month(review_date) AS INTEGER) AS months_since
FROM stg_reviews
