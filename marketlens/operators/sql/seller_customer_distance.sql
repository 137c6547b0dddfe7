-- Haversine km between seller and buyer zip centroids, per item.
WITH centroid AS (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
    FROM geolocation
    WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
    GROUP BY 1
),
located AS (
    SELECT i.order_id, i.order_item_id, i.seller_id,
           sc.lat AS s_lat, sc.lng AS s_lng, bc.lat AS b_lat, bc.lng AS b_lng
    FROM order_items i
    LEFT JOIN market_orders o ON i.order_id = o.order_id
    LEFT JOIN order_customers c ON o.customer_id = c.customer_id
    LEFT JOIN sellers s ON i.seller_id = s.seller_id
    LEFT JOIN centroid bc ON c.customer_zip_code_prefix = bc.zip
    LEFT JOIN centroid sc ON s.seller_zip_code_prefix = sc.zip
)
SELECT order_id, order_item_id, seller_id,
       CASE WHEN s_lat IS NOT NULL AND b_lat IS NOT NULL THEN
       2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(b_lat - s_lat) / 2), 2)
           + cos(radians(s_lat)) * cos(radians(b_lat)) * pow(sin(radians(b_lng - s_lng) / 2), 2))))
       END AS distance_km
FROM located
