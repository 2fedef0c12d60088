-- needs: stg_listings, dim_listing_history
-- One row per view of a staged listing, with the terms in force at that moment.
WITH once AS (
    SELECT * FROM listing_views QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY viewed_at,
        listing_id DESC NULLS LAST, page_url DESC NULLS LAST, referrer_url DESC NULLS LAST, device DESC NULLS LAST) = 1
)
SELECT v.view_id, md5(CAST(v.listing_id AS VARCHAR)) AS listing_key, v.listing_id, v.viewed_at,
       CAST(timezone('UTC', v.viewed_at) AS DATE) AS view_date, lower(trim(v.device, ' ')) AS device,
       nullif(regexp_extract(v.page_url, '[?&]utm_source=([^&]*)', 1), '') AS utm_source,
       nullif(regexp_extract(v.page_url, '[?&]utm_medium=([^&]*)', 1), '') AS utm_medium,
       h.host_id, h.room_type, h.price, h.minimum_nights, h.is_bookable
FROM (SELECT * FROM once WHERE listing_id IN (SELECT listing_id FROM stg_listings)) AS v
ASOF LEFT JOIN dim_listing_history AS h ON v.listing_id = h.listing_id AND v.viewed_at >= h.effective_date
