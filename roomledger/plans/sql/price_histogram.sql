-- needs: stg_listings
-- Staged listing prices in ten 50-wide bins over [0, 500) with under- and overflow bins.
SELECT bucket,
       CASE WHEN bucket BETWEEN 1 AND 10 THEN CAST(50 * (bucket - 1) AS INTEGER) END AS lower,
       CASE WHEN bucket BETWEEN 1 AND 10 THEN CAST(50 * bucket AS INTEGER) END AS upper,
       count(*) AS listings
FROM (
    SELECT CAST(CASE WHEN price < 0 THEN 0 WHEN price >= 500 THEN 11
                     ELSE floor(price / 50) + 1 END AS BIGINT) AS bucket
    FROM stg_listings WHERE price IS NOT NULL
) AS binned
GROUP BY bucket
