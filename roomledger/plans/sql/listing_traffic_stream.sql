-- Distinct views and the latest one per listing and day.
SELECT listing_id, CAST(timezone('UTC', viewed_at) AS DATE) AS view_date, count(DISTINCT view_id) AS views,
       max(viewed_at) AS last_viewed_at
FROM listing_views WHERE listing_id IS NOT NULL GROUP BY 1, 2
