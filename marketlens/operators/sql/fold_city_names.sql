-- Each distinct raw city and its ASCII folding.
SELECT raw_city, regexp_replace(strip_accents(replace(replace(raw_city, 'º', 'o'), '´', ' ')), '[^\x00-\x7F]', '', 'g') AS folded_city
FROM (SELECT DISTINCT geolocation_city AS raw_city FROM geolocation WHERE geolocation_city IS NOT NULL)
