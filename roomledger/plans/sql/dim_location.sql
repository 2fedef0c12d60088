-- needs: stg_listings
-- One row per staged listing with the area named by its title (audit column omitted).
WITH located AS (
    SELECT listing_id,
        CASE WHEN lower(listing_name) LIKE '%mitte%' THEN 'Mitte'
             WHEN lower(listing_name) LIKE '%prenzlauer berg%' OR lower(listing_name) LIKE '%p-berg%' OR lower(listing_name) LIKE '%prenzlberg%' THEN 'Prenzlauer Berg'
             WHEN lower(listing_name) LIKE '%kreuzberg%' OR lower(listing_name) LIKE '%xberg%' OR lower(listing_name) LIKE '%x-berg%' THEN 'Kreuzberg'
             WHEN lower(listing_name) LIKE '%neukölln%' OR lower(listing_name) LIKE '%neukolln%' THEN 'Neukölln'
             WHEN lower(listing_name) LIKE '%friedrichshain%' OR lower(listing_name) LIKE '%fhain%' OR lower(listing_name) LIKE '%f-hain%' THEN 'Friedrichshain'
             WHEN lower(listing_name) LIKE '%charlottenburg%' THEN 'Charlottenburg'
             WHEN lower(listing_name) LIKE '%schöneberg%' OR lower(listing_name) LIKE '%schoneberg%' THEN 'Schöneberg'
             WHEN lower(listing_name) LIKE '%wedding%' THEN 'Wedding'
             WHEN lower(listing_name) LIKE '%moabit%' THEN 'Moabit'
             WHEN lower(listing_name) LIKE '%pankow%' THEN 'Pankow'
             WHEN lower(listing_name) LIKE '%alexanderplatz%' OR lower(listing_name) LIKE '%potsdamer platz%' OR lower(listing_name) LIKE '%checkpoint charlie%' THEN 'Major Landmark'
             WHEN lower(listing_name) LIKE '%kudamm%' OR lower(listing_name) LIKE '%kurfürstendamm%' THEN 'City West / Shopping'
             WHEN lower(listing_name) LIKE '%city center%' OR lower(listing_name) LIKE '%central%' OR lower(listing_name) LIKE '%heart of%' THEN 'Central Area'
             ELSE 'Other / Residential' END AS area_type
    FROM stg_listings
), per_area AS (
    SELECT area_type, count(DISTINCT listing_id) AS total_listings_in_area FROM located GROUP BY area_type
)
SELECT md5(CAST(l.listing_id AS VARCHAR)) AS location_key, l.listing_id, l.area_type,
       'Unknown' AS city, 'Unknown' AS neighborhood, a.total_listings_in_area,
       CASE WHEN a.total_listings_in_area > 100 THEN 'High Density'
            WHEN a.total_listings_in_area BETWEEN 50 AND 100 THEN 'Medium Density'
            ELSE 'Low Density' END AS area_density
FROM located AS l JOIN per_area AS a ON l.area_type = a.area_type
