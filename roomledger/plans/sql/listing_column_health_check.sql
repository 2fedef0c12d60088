-- needs: stg_listings
-- Per room type: price variety, blank names and price coverage.
SELECT room_type, count(*) AS rows, count(DISTINCT price) AS distinct_prices,
       count(*) FILTER (WHERE trim(listing_name, ' ') = '') AS blank_names,
       count(price) / count(*) AS price_share,
       count(DISTINCT price) <> 1 AS not_constant,
       count(*) FILTER (WHERE trim(listing_name, ' ') = '') = 0 AS names_ok,
       count(price) / count(*) >= 0.95 AS share_ok,
       count(DISTINCT price) > 0 AS has_price
FROM stg_listings GROUP BY room_type
