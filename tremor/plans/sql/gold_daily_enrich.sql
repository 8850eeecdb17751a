WITH run AS (
    SELECT CAST(max(CAST("time" AT TIME ZONE 'UTC' AS DATE)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS DATE) AS start_day FROM silver_events
), src AS (
    SELECT silver_events.* FROM silver_events, run
    WHERE "time" > (CAST(run.start_day AS TIMESTAMP) AT TIME ZONE 'UTC')
), latest AS (
    SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, "time", updated FROM src
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
                 elevation DESC NULLS LAST, title DESC NULLS LAST, place_description DESC NULLS LAST,
                 sig DESC NULLS LAST, mag DESC NULLS LAST, magType DESC NULLS LAST, "time" DESC NULLS LAST) = 1
), new_rows AS (
    SELECT * FROM latest WHERE id NOT IN (SELECT id FROM gold_events WHERE id IS NOT NULL)
),
pts AS (
    SELECT DISTINCT latitude, longitude FROM new_rows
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
FROM new_rows s LEFT JOIN nearest n ON s.latitude = n.latitude AND s.longitude = n.longitude
