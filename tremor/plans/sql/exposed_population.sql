WITH events AS (
    SELECT * FROM silver_events WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
                     elevation DESC NULLS LAST, title DESC NULLS LAST, place_description DESC NULLS LAST,
                     sig DESC NULLS LAST, mag DESC NULLS LAST, magType DESC NULLS LAST, "time" DESC NULLS LAST) = 1
),
located AS (
    SELECT id, latitude, longitude FROM events
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
),
people AS (
    SELECT place_id, lat, lon, population FROM places
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND population IS NOT NULL
),
near AS (
    SELECT e.id, p.* FROM located e JOIN people p
    ON 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(p.lat - e.latitude) / 2), 2)
        + cos(radians(e.latitude)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - e.longitude) / 2), 2)))) <= 100
)
SELECT e.id, count(n.place_id) AS n_places, CAST(coalesce(sum(n.population), 0) AS BIGINT) AS population,
       first(n.place_id ORDER BY n.population DESC, n.place_id) AS largest_place_id
FROM located e LEFT JOIN near n ON n.id = e.id GROUP BY e.id
