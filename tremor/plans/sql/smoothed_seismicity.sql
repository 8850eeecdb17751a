WITH latest AS (
    SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, "time", updated FROM silver_events WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
                 elevation DESC NULLS LAST, title DESC NULLS LAST, place_description DESC NULLS LAST,
                 sig DESC NULLS LAST, mag DESC NULLS LAST, magType DESC NULLS LAST, "time" DESC NULLS LAST) = 1
), events AS (
    SELECT least(floor(latitude * 2), 179) AS r, CASE WHEN longitude = 180 THEN -360 ELSE floor(longitude * 2) END AS c, "time"
    FROM latest WHERE mag >= 4 AND isfinite(mag) AND "time" IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), years AS (
    SELECT date_diff('microseconds', min("time"), max("time")) / (365.25 * 86400000000) AS years FROM events
), grid AS (
    SELECT r, c, (r + 0.5) / 2 AS lat, (c + 0.5) / 2 AS lon, n FROM range(-180, 180) a(r) CROSS JOIN range(-360, 360) b(c) LEFT JOIN (SELECT r, c, count(*) AS n FROM events GROUP BY ALL) e USING (r, c)
), weights AS (
    -- By symmetry, a cell's neighbours weigh the same in every column.
    SELECT a.r, b.r AS r2, b.c + 360 AS aside, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS d
    FROM grid a JOIN grid b ON a.c = -360 AND abs(a.r - b.r) <= 3 WHERE d <= 150
)
SELECT g.lat, g.lon, coalesce(g.n, 0) AS n_events, s.rate
FROM (
    SELECT w.r, (e.c + 360 - aside + 720) % 720 - 360 AS c,
           sum(e.n * exp(-pow(d / 50, 2))) / any_value(t.total) / nullif((SELECT years FROM years), 0) AS rate
    FROM weights w JOIN grid e ON e.r = w.r2 AND e.n > 0
    JOIN (SELECT r, sum(exp(-pow(d / 50, 2))) AS total FROM weights GROUP BY r) t ON t.r = w.r
    GROUP BY ALL
) s JOIN grid g ON g.r = s.r AND g.c = s.c
