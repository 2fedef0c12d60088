-- A gap begins where a range ends that no other range of the listing reaches beyond, before some range starts again.
WITH ranges AS (
    SELECT DISTINCT listing_id, valid_from, coalesce(valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to
    FROM listing_locations WHERE valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)
)
SELECT a.listing_id, a.valid_to AS gap_from, min(b.valid_from) AS gap_to
FROM ranges AS a JOIN ranges AS b ON a.listing_id = b.listing_id AND b.valid_from > a.valid_to
WHERE NOT EXISTS (SELECT 1 FROM ranges AS c WHERE c.listing_id = a.listing_id
                  AND c.valid_from <= a.valid_to AND c.valid_to > a.valid_to)
GROUP BY 1, 2
