-- Located points per zip: count and mean coordinates.
SELECT geolocation_zip_code_prefix AS zipcode, count(*) AS n_points,
       avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM geolocation
WHERE geolocation_lat IS NOT NULL
GROUP BY 1
