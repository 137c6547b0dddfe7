-- Seller markers merged into cells of 360 / 2^5 degrees (zoom 5).
WITH geo AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix_id, geolocation_lat, geolocation_lng,
           regexp_replace(strip_accents(replace(replace(geolocation_city, 'º', 'o'), '´', ' ')), '[^\x00-\x7F]', '', 'g') AS geolocation_city, geolocation_state
    FROM geolocation
),
seller_centroids AS (
    SELECT g.geolocation_city AS city, count(*) AS nb_seller, count(*) AS nb_zipcode,
           avg(g.geolocation_lat) AS lat, avg(g.geolocation_lng) AS lng
    FROM sellers s LEFT JOIN geo g ON s.seller_zip_code_prefix = g.zip_code_prefix_id
    WHERE g.geolocation_lat IS NOT NULL
    GROUP BY g.geolocation_city
)
SELECT CAST(floor(lng / (360.0 / 32)) AS BIGINT) AS cell_x, CAST(floor(lat / (360.0 / 32)) AS BIGINT) AS cell_y,
       count(*) AS n_points, avg(lat) AS lat, avg(lng) AS lng
FROM seller_centroids
WHERE lat IS NOT NULL AND lng IS NOT NULL
GROUP BY 1, 2
