-- Extent of the customer markers.
WITH geo AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix_id, geolocation_lat, geolocation_lng,
           regexp_replace(strip_accents(replace(replace(geolocation_city, 'º', 'o'), '´', ' ')), '[^\x00-\x7F]', '', 'g') AS geolocation_city, geolocation_state
    FROM geolocation
),
addresses AS (
    SELECT DISTINCT customer_unique_id, customer_zip_code_prefix AS zip_code_prefix_id,
           customer_city, customer_state
    FROM order_customers
),
customer_centroids AS (
    SELECT a.zip_code_prefix_id AS zipcode, g.geolocation_city AS city, count(*) AS nb_customer,
           avg(g.geolocation_lat) AS lat, avg(g.geolocation_lng) AS lng
    FROM addresses a LEFT JOIN geo g ON a.zip_code_prefix_id = g.zip_code_prefix_id
    WHERE g.geolocation_lat IS NOT NULL
    GROUP BY 1, 2
)
SELECT min(lat) AS min_lat, min(lng) AS min_lng, max(lat) AS max_lat, max(lng) AS max_lng FROM customer_centroids
