WITH placed AS (
    SELECT id, sig_class, longitude, CASE WHEN isnan(mag) THEN NULL ELSE mag END AS mag, radians(greatest(-85.0511, least(85.0511, latitude))) AS p
    FROM gold_events WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), tiles AS (
    SELECT CAST(z AS INTEGER) AS zoom, CAST(least(pow(2, z) - 1, floor(pow(2, z) * (longitude + 180) / 360)) AS INTEGER) AS x,
           CAST(floor(pow(2, z) * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2) AS INTEGER) AS y, sig_class, id, mag
    FROM placed, range(13) zooms(z)
)
SELECT zoom, x, y, sig_class, count(id) AS number_of_eq, max(mag) AS strongest_eq FROM tiles GROUP BY ALL
