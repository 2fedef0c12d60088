-- Raw versions updated before they were created.
SELECT 'raw_listings' AS table_name, id, created_at, updated_at FROM raw_listings WHERE updated_at < created_at
UNION ALL
SELECT 'raw_hosts', id, created_at, updated_at FROM raw_hosts WHERE updated_at < created_at
