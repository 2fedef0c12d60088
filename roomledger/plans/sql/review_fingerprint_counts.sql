-- Fingerprints of raw reviews held by more than one row.
SELECT fingerprint, count(*) AS rows
FROM (
    SELECT md5(concat_ws('||', CAST(listing_id AS VARCHAR),
                         strftime(timezone('UTC', date), '%Y-%m-%d %H:%M:%S'),
                         reviewer_name)) AS fingerprint
    FROM raw_reviews
) AS prints
GROUP BY fingerprint
HAVING count(*) > 1
