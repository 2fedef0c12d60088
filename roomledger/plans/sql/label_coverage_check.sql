-- Labels that are expected and never occur, or occur unexpectedly.
WITH expected(table_name, column_name, labels) AS (
    VALUES ('raw_hosts', 'is_superhost', ['t', 'true', 'yes', '1', 'f', 'false', 'no', '0']),
           ('raw_reviews', 'sentiment', ['positive', 'pos', 'good', 'negative', 'neg', 'bad', 'neutral', 'mixed']),
           ('listing_views', 'device', ['mobile', 'desktop', 'tablet', 'app'])
), found AS (
    SELECT 'raw_hosts' AS table_name, lower(trim(is_superhost, ' ')) AS label FROM raw_hosts
    UNION ALL SELECT 'raw_reviews', lower(trim(sentiment, ' ')) FROM raw_reviews
    UNION ALL SELECT 'listing_views', lower(trim(device, ' ')) FROM listing_views
)
SELECT table_name, column_name, label, 'unexpected' AS problem, count(table_name) AS rows
FROM found JOIN expected USING (table_name) WHERE label IS NULL OR NOT list_contains(labels, label) GROUP BY ALL
UNION ALL
SELECT table_name, column_name, label, 'missing', 0
FROM (SELECT table_name, column_name, unnest(labels) AS label FROM expected) AS e
WHERE NOT EXISTS (SELECT 1 FROM found AS f WHERE f.table_name = e.table_name AND f.label = e.label)
