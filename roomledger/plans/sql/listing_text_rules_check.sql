-- needs: stg_listings
-- Titles with forbidden text, and addresses of another form or listing.
SELECT listing_id, 'title_forbidden' AS rule, listing_name AS value
FROM stg_listings WHERE regexp_matches(listing_name, '@|!!|http|www\.', 'i')
UNION ALL
SELECT listing_id, 'address_form', listing_url
FROM stg_listings WHERE NOT regexp_matches(listing_url, '^https://(www\.)?staylane\.example/rooms/', 'i')
UNION ALL
SELECT listing_id, 'address_listing', listing_url
FROM stg_listings WHERE regexp_extract(lower(listing_url), '/rooms/([0-9]*)', 1) <> CAST(listing_id AS VARCHAR)
