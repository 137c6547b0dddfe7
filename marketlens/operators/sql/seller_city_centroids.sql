-- Seller-point pairs per folded city, over the plain join.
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
SELECT * FROM seller_centroids
