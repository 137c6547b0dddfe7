-- Points with the zip renamed and the city folded to ASCII.
-- The folding is spelled out for the non-ASCII characters found in city names.
SELECT geolocation_zip_code_prefix AS zip_code_prefix_id, geolocation_lat, geolocation_lng,
       regexp_replace(strip_accents(replace(replace(geolocation_city, 'º', 'o'), '´', ' ')), '[^\x00-\x7F]', '', 'g') AS geolocation_city,
       geolocation_state
FROM geolocation
