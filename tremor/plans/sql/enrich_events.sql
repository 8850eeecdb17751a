WITH pts AS (
    SELECT DISTINCT latitude, longitude FROM silver_events
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
),
nearest AS (
    SELECT p.latitude, p.longitude, g.place_id, g.cc AS country_code,
           (p.latitude - g.lat) * (p.latitude - g.lat) + (p.longitude - g.lon) * (p.longitude - g.lon) AS dist2
    FROM pts p, (SELECT place_id, lat, lon, cc FROM places WHERE lat IS NOT NULL AND lon IS NOT NULL) g
    QUALIFY row_number() OVER (PARTITION BY p.latitude, p.longitude ORDER BY dist2, g.place_id) = 1
)
SELECT s.id, s.longitude, s.latitude, s.elevation, s.title, s.place_description, s.sig, s.mag, s.magType,
       s."time", s.updated, n.country_code,
       CASE WHEN s.sig < 100 THEN 'Low' WHEN s.sig < 500 THEN 'Moderate' ELSE 'High' END AS sig_class
FROM silver_events s LEFT JOIN nearest n ON s.latitude = n.latitude AND s.longitude = n.longitude
