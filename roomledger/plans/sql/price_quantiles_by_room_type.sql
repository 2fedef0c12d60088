-- needs: stg_listings
-- Exact price quantiles per room type.
SELECT room_type, count(price) AS n,
       quantile_cont(CAST(price AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(price AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(price AS DOUBLE), 0.75) AS p75,
       quantile_cont(CAST(price AS DOUBLE), 0.95) AS p95
FROM stg_listings
WHERE price IS NOT NULL
GROUP BY room_type
