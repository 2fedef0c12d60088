-- Page-view traffic by URL host and path parsed from the logged address.
WITH parsed AS (
    SELECT view_id, device,
           replace(replace(replace(page_url, 'android-app://', ''), 'http://', ''), 'https://', '') AS host_rest,
           replace(replace(page_url, 'http://', ''), 'https://', '') AS path_rest
    FROM listing_views
    WHERE page_url IS NOT NULL
)
SELECT split_part(split_part(host_rest, '/', 1), '?', 1) AS url_host,
       CASE WHEN strpos(path_rest, '/') > 0
            THEN split_part(substring(path_rest, strpos(path_rest, '/') + 1), '?', 1)
            WHEN strpos(path_rest, '?') > 0 THEN ''
       END AS url_path,
       count(DISTINCT view_id) AS views,
       count(DISTINCT device) AS devices
FROM parsed
GROUP BY 1, 2
