-- Days on which a device's page views are below half or above twice their median.
WITH dated AS (
    SELECT lower(trim(device, ' ')) AS device, CAST(timezone('UTC', viewed_at) AS DATE) AS date_day, view_id FROM listing_views
), days AS (
    SELECT CAST(unnest(generate_series(min(date_day), max(date_day) - 1, INTERVAL 1 DAY)) AS DATE) AS date_day FROM dated
), counted AS (
    SELECT g.device, g.date_day, count(DISTINCT d.view_id) AS views
    FROM (SELECT DISTINCT device, days.date_day FROM dated, days) AS g
    LEFT JOIN dated AS d ON d.date_day = g.date_day AND d.device IS NOT DISTINCT FROM g.device
    GROUP BY 1, 2
), usual AS (
    SELECT *, CAST(median(views) OVER (PARTITION BY device) AS DOUBLE) AS expected_views FROM counted
)
SELECT *, CASE WHEN views < expected_views THEN 'low' ELSE 'high' END AS problem
FROM usual WHERE views < 0.5 * expected_views OR views > 2 * expected_views
