-- Latest version of each listing with parsed price and categories (audit columns omitted).
SELECT
    id AS listing_id,
    trim(listing_url, ' ') AS listing_url,
    trim(name, ' ') AS listing_name,
    CASE WHEN lower(room_type) LIKE '%entire%' THEN 'Entire Home/apt'
         WHEN lower(room_type) LIKE '%private%' THEN 'Private Room'
         WHEN lower(room_type) LIKE '%shared%' THEN 'Shared Room'
         WHEN lower(room_type) LIKE '%hotel%' THEN 'Hotel Room'
         ELSE 'Other' END AS room_type,
    host_id,
    price_value AS price,
    CAST(CASE WHEN minimum_nights <= 0 THEN 1 WHEN minimum_nights > 365 THEN 365
              ELSE minimum_nights END AS INTEGER) AS minimum_nights,
    CASE WHEN price_value < 50 THEN 'Budget'
         WHEN price_value BETWEEN 50 AND 150 THEN 'Mid-Range'
         WHEN price_value BETWEEN 151 AND 300 THEN 'Premium'
         WHEN price_value > 300 THEN 'Luxury'
         ELSE 'Unknown' END AS price_category,
    CASE WHEN minimum_nights <= 1 THEN 'Flexible'
         WHEN minimum_nights BETWEEN 2 AND 7 THEN 'Short Stay'
         WHEN minimum_nights BETWEEN 8 AND 30 THEN 'Medium Stay'
         WHEN minimum_nights > 30 THEN 'Long Stay'
         ELSE 'Unknown' END AS stay_type,
    coalesce(price_value > 0 AND minimum_nights > 0, FALSE) AS is_bookable,
    created_at AS listing_created_at,
    updated_at AS listing_updated_at,
    'stg_listings' AS source_model
FROM (
    SELECT *,
        TRY_CAST(CASE WHEN regexp_replace(price, '[^0-9.]', '', 'g') = '' THEN '0'
                      ELSE regexp_replace(price, '[^0-9.]', '', 'g') END AS DECIMAL(10, 2)) AS price_value,
        row_number() OVER (
            PARTITION BY id
            ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
                     listing_url DESC NULLS LAST, name DESC NULLS LAST, room_type DESC NULLS LAST,
                     minimum_nights DESC NULLS LAST, host_id DESC NULLS LAST, price DESC NULLS LAST) AS rn
    FROM raw_listings
) AS versions
WHERE rn = 1 AND id IS NOT NULL AND host_id IS NOT NULL
