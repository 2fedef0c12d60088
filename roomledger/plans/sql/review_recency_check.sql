-- Latest non-future raw review and whether it is within a day of as_of.
SELECT max(date) AS latest_review_at,
       coalesce(max(date) >= TIMESTAMPTZ '2025-11-15 12:00:00+00' - INTERVAL 1 DAY, FALSE) AS is_recent
FROM raw_reviews WHERE date <= TIMESTAMPTZ '2025-11-15 12:00:00+00'
