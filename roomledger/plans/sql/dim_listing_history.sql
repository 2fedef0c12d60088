-- Periods in which a listing's owner, title, room type, price and booking terms held.
WITH priced AS (
    SELECT *, coalesce(updated_at, created_at) AS dated,
           nullif(regexp_replace(price, '[^0-9.]', '', 'g'), '') AS digits
    FROM raw_listings WHERE id IS NOT NULL
), ranked AS (
    SELECT *, CASE WHEN price IS NOT NULL THEN TRY_CAST(coalesce(digits, '0') AS DECIMAL(10, 2)) END AS amount,
           row_number() OVER (PARTITION BY id, dated ORDER BY
               updated_at DESC NULLS LAST, created_at DESC NULLS LAST, listing_url DESC NULLS LAST, name DESC NULLS LAST,
               room_type DESC NULLS LAST, minimum_nights DESC NULLS LAST, host_id DESC NULLS LAST,
               price DESC NULLS LAST) AS place
    FROM priced WHERE dated IS NOT NULL
), terms AS (
    SELECT id AS listing_id, host_id, trim(name, ' ') AS listing_name,
           CASE WHEN contains(lower(room_type), 'entire') THEN 'Entire Home/apt'
                WHEN contains(lower(room_type), 'private') THEN 'Private Room'
                WHEN contains(lower(room_type), 'shared') THEN 'Shared Room'
                WHEN contains(lower(room_type), 'hotel') THEN 'Hotel Room' ELSE 'Other' END AS room_type,
           amount AS price, CAST(greatest(1, least(365, minimum_nights)) AS INTEGER) AS clamped, minimum_nights,
           coalesce(amount > 0 AND minimum_nights > 0, FALSE) AS is_bookable, dated
    FROM ranked WHERE place = 1
), compared AS (
    SELECT *, CAST((host_id, listing_name, room_type, price,
                    CASE WHEN minimum_nights IS NOT NULL THEN clamped END, is_bookable) AS VARCHAR) AS held
    FROM terms
), changed AS (
    SELECT * FROM compared
    QUALIFY lag(held) OVER (PARTITION BY listing_id ORDER BY dated) IS DISTINCT FROM held
)
SELECT md5(CAST(listing_id AS VARCHAR)) AS listing_key, listing_id, host_id, listing_name, room_type, price,
       CASE WHEN minimum_nights IS NOT NULL THEN clamped END AS minimum_nights, is_bookable, dated AS effective_date,
       lead(dated) OVER (PARTITION BY listing_id ORDER BY dated) AS end_date,
       lead(dated) OVER (PARTITION BY listing_id ORDER BY dated) IS NULL AS is_current
FROM changed
