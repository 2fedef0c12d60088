-- Traffic days that do not directly follow the previous traffic day.
SELECT date_day, previous_day, CAST(date_diff('day', previous_day, date_day) AS INTEGER) AS gap_days
FROM (
    SELECT d AS date_day, lag(d) OVER (ORDER BY d) AS previous_day
    FROM (SELECT DISTINCT CAST(timezone('UTC', viewed_at) AS DATE) AS d FROM listing_views) AS days
) AS seq
WHERE previous_day IS NOT NULL AND date_diff('day', previous_day, date_day) <> 1
