-- Page views per campaign source and medium from the logged address.
SELECT nullif(regexp_extract(page_url, '[?&]utm_source=([^&]*)', 1), '') AS utm_source,
       nullif(regexp_extract(page_url, '[?&]utm_medium=([^&]*)', 1), '') AS utm_medium,
       count(DISTINCT view_id) AS views,
       count(DISTINCT listing_id) AS listings
FROM listing_views
GROUP BY 1, 2
