-- Days between the first and last traffic day without any views.
WITH days AS (
    SELECT DISTINCT CAST(timezone('UTC', viewed_at) AS DATE) AS d FROM listing_views
), bounds AS (SELECT min(d) AS lo, max(d) AS hi FROM days)
SELECT CAST(s.d AS DATE) AS date_day
FROM bounds, range(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS s(d)
WHERE CAST(s.d AS DATE) NOT IN (SELECT d FROM days)
