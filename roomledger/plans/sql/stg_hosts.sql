-- Latest cleaned version of each host (audit columns omitted).
SELECT
    id AS host_id,
    trim(upper(name), ' ') AS host_name,
    CASE WHEN lower(trim(is_superhost, ' ')) IN ('t', 'true', 'yes', '1') THEN TRUE
         WHEN lower(trim(is_superhost, ' ')) IN ('f', 'false', 'no', '0') THEN FALSE END AS is_superhost,
    created_at AS host_created_at,
    updated_at AS host_updated_at,
    date_sub('day', timezone('UTC', created_at), TIMESTAMP '2025-11-15 12:00:00') AS days_as_host,
    CASE WHEN date_sub('day', timezone('UTC', created_at), TIMESTAMP '2025-11-15 12:00:00') < 90 THEN 'New Host'
         WHEN date_sub('day', timezone('UTC', created_at), TIMESTAMP '2025-11-15 12:00:00') BETWEEN 90 AND 365 THEN 'Intermediate'
         WHEN date_sub('day', timezone('UTC', created_at), TIMESTAMP '2025-11-15 12:00:00') > 365 THEN 'Experienced'
         ELSE 'Unknown' END AS host_experience_level,
    'stg_hosts' AS source_model
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
                 name DESC NULLS LAST, is_superhost DESC NULLS LAST) AS rn
    FROM raw_hosts
) AS versions
WHERE rn = 1 AND id IS NOT NULL
