WITH centroids AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
    FROM geolocation
    WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
    GROUP BY 1
), pairs AS (
    SELECT a.zip AS zipcode, seller_id,
           2 * 6371.0 * asin(sqrt(least(1, sin((s.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(s.lat) * sin((s.lng - a.lng) / 2) ** 2))) AS distance_km
    FROM (SELECT * FROM centroids WHERE zip IN (SELECT customer_zip_code_prefix FROM order_customers)) a,
         sellers JOIN centroids s ON s.zip = seller_zip_code_prefix
)
SELECT zipcode, row_number() OVER (PARTITION BY zipcode ORDER BY distance_km, seller_id)::int AS rank, seller_id, distance_km
FROM pairs
QUALIFY rank <= 5
