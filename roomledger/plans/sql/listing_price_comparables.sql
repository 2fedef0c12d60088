-- needs: stg_listings
-- Each bookable listing's price against the 20 nearest listings of its room type, measuring all pairs.
WITH positions AS (
  SELECT listing_id, latitude, longitude
  FROM listing_locations
  WHERE valid_to IS NULL AND latitude BETWEEN -90 AND 90 AND longitude IS NOT NULL
    AND NOT (latitude = 0 AND longitude = 0)
  QUALIFY row_number() OVER (PARTITION BY listing_id
                             ORDER BY valid_from DESC NULLS LAST, latitude DESC, longitude DESC) = 1
), candidates AS (
  SELECT listing_id, room_type, price, radians(latitude) AS lat, radians(longitude) AS lon
  FROM stg_listings JOIN positions USING (listing_id)
  WHERE is_bookable AND isfinite(longitude)
), pairs AS (
  SELECT a.listing_id, b.listing_id AS other_id, b.price AS other_price,
         2 * 3961 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
                              + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) * 1.60934 AS km
  FROM candidates a JOIN candidates b ON a.room_type = b.room_type AND a.listing_id <> b.listing_id
  QUALIFY row_number() OVER (PARTITION BY a.listing_id ORDER BY km, b.listing_id) <= 20
), compared AS (
  SELECT listing_id, count(*) AS comparables, max(km) AS farthest_km,
         median(CAST(other_price AS DOUBLE)) AS median_price
  FROM pairs GROUP BY listing_id
)
SELECT listing_id, room_type, price, coalesce(comparables, 0) AS comparables, farthest_km, median_price,
       CAST(price AS DOUBLE) / median_price AS price_ratio
FROM candidates LEFT JOIN compared USING (listing_id)
