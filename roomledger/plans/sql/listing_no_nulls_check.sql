-- needs: stg_listings
-- NULL counts of listing key columns, one row if any is positive.
SELECT * FROM (
    SELECT count(*) FILTER (WHERE listing_id IS NULL) AS listing_id_null_count,
           count(*) FILTER (WHERE host_id IS NULL) AS host_id_null_count,
           count(*) FILTER (WHERE listing_name IS NULL) AS listing_name_null_count,
           count(*) FILTER (WHERE price IS NULL) AS price_null_count
    FROM stg_listings
) AS counts
WHERE listing_id_null_count > 0 OR host_id_null_count > 0 OR listing_name_null_count > 0
   OR price_null_count > 0
