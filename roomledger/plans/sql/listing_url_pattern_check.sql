-- Raw listing rows whose address breaks the canonical pattern or the length rule.
SELECT id, listing_url, 'pattern' AS rule
FROM raw_listings
WHERE listing_url IS NOT NULL
  AND NOT regexp_matches(listing_url, '^https://www\.staylane\.example/rooms/[0-9]+$')
UNION ALL
SELECT id, listing_url, 'length' AS rule
FROM raw_listings
WHERE listing_url IS NOT NULL AND length(listing_url) NOT BETWEEN 20 AND 200
