WITH latest AS (
    SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, "time", updated FROM silver_events WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
                 elevation DESC NULLS LAST, title DESC NULLS LAST, place_description DESC NULLS LAST,
                 sig DESC NULLS LAST, mag DESC NULLS LAST, magType DESC NULLS LAST, "time" DESC NULLS LAST) = 1
), placed AS (
    SELECT CAST(floor(latitude) AS INTEGER) AS area_lat, CAST(floor(longitude) AS INTEGER) AS area_lon, "time", CASE WHEN isnan(mag) THEN NULL ELSE mag END AS mag, id
    FROM latest WHERE "time" IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
), marked AS (
    SELECT *, "time" - lag("time") OVER w < INTERVAL 6 HOURS AS follows FROM placed WINDOW w AS (PARTITION BY area_lat, area_lon ORDER BY "time", id)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE follows IS NOT TRUE) OVER (PARTITION BY area_lat, area_lon ORDER BY "time", id) AS burst FROM marked
)
SELECT area_lat, area_lon, min("time") AS start_time, max("time") AS end_time, count(*) AS n_events, max(mag) AS strongest_mag
FROM numbered GROUP BY area_lat, area_lon, burst HAVING count(*) >= 10
