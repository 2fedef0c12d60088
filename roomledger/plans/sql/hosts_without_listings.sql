-- needs: stg_hosts, stg_listings
-- Staged hosts that own no staged listing.
SELECT h.host_id, h.host_name, CAST(0 AS BIGINT) AS listing_count
FROM stg_hosts AS h
WHERE NOT EXISTS (SELECT 1 FROM stg_listings AS l WHERE l.host_id = h.host_id)
