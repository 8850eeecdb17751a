WITH pts AS (
    SELECT DISTINCT latitude, longitude FROM gold_events
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
),
nearest AS (
    SELECT p.latitude, p.longitude, g.place_id, g.cc AS country_code,
           (p.latitude - g.lat) * (p.latitude - g.lat) + (p.longitude - g.lon) * (p.longitude - g.lon) AS dist2
    FROM pts p, (SELECT place_id, lat, lon, cc FROM places WHERE lat IS NOT NULL AND lon IS NOT NULL) g
    QUALIFY row_number() OVER (PARTITION BY p.latitude, p.longitude ORDER BY dist2, g.place_id) = 1
)
SELECT g.id, g.latitude, g.longitude, g.country_code AS stored_code, n.country_code AS computed_code, n.place_id
FROM gold_events g LEFT JOIN nearest n ON g.latitude = n.latitude AND g.longitude = n.longitude
WHERE g.id IS NOT NULL AND g.country_code IS DISTINCT FROM n.country_code
