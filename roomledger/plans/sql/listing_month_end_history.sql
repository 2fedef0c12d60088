-- needs: stg_listings, stg_reviews, dim_listing_history
-- Terms and review totals of each listing as they stood at every month's end.
WITH months AS (
    SELECT listing_id, least(last_day(CAST(month AS DATE)), DATE '2025-11-15') AS snapshot_date
    FROM (
        SELECT listing_id, unnest(generate_series(
            date_trunc('month', timezone('UTC', listing_created_at)), TIMESTAMP '2025-11-01', INTERVAL 1 MONTH)) AS month
        FROM stg_listings WHERE timezone('UTC', listing_created_at) <= TIMESTAMP '2025-11-15 12:00:00'
    ) AS listed
), counted AS (
    SELECT m.listing_id, m.snapshot_date,
           count(r.listing_id) FILTER (date_trunc('month', r.review_date) = date_trunc('month', m.snapshot_date)) AS in_month,
           count(r.listing_id) AS to_date, count(r.listing_id) FILTER (r.sentiment_category = 'Positive') AS positive
    FROM months AS m LEFT JOIN stg_reviews AS r ON r.listing_id = m.listing_id AND r.review_date <= m.snapshot_date
    GROUP BY ALL
)
SELECT c.listing_id, c.snapshot_date, h.host_id, h.room_type, h.price, h.minimum_nights, h.is_bookable,
       c.in_month AS reviews_in_month, c.to_date AS reviews_to_date, c.positive AS positive_reviews_to_date
FROM (SELECT *, CAST(snapshot_date AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS moment FROM counted) AS c
ASOF LEFT JOIN (SELECT *, timezone('UTC', effective_date) AS since FROM dim_listing_history) AS h
    ON c.listing_id = h.listing_id AND c.moment >= h.since
