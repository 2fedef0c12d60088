-- needs: stg_listings, stg_reviews
-- Listings and reviews held by groups of the largest hosts.
WITH hosts AS (
    SELECT host_id, count(DISTINCT l.listing_id) AS listings, count(r.listing_id) AS reviews
    FROM stg_listings AS l LEFT JOIN stg_reviews AS r ON r.listing_id = l.listing_id GROUP BY host_id
), ranked AS (
    SELECT measure, value, row_number() OVER (PARTITION BY measure ORDER BY value DESC) AS place,
           count(value) OVER (PARTITION BY measure) AS n
    FROM (UNPIVOT hosts ON listings, reviews INTO NAME measure VALUE value)
), groups(host_group, percent) AS (
    VALUES ('largest', 0), ('top 1%', 1), ('top 5%', 5), ('top 10%', 10), ('top 50%', 50), ('all', 100)
)
SELECT measure, host_group, count(value) FILTER (inside) AS hosts, CAST(sum(value) FILTER (inside) AS BIGINT) AS held,
       min(value) FILTER (inside) AS smallest, sum(value) FILTER (inside) / nullif(sum(value), 0) AS share
FROM (SELECT *, place <= greatest(1, ceil(n * percent / 100)) AS inside FROM ranked, groups) AS grouped
GROUP BY measure, host_group
