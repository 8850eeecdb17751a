WITH run AS (
    SELECT CAST(max(CAST("time" AT TIME ZONE 'UTC' AS DATE)) + INTERVAL 1 DAY - INTERVAL 7 DAY AS DATE) AS start_day FROM silver_events
)
SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, "time", updated FROM silver_events, run
WHERE "time" > (CAST(run.start_day AS TIMESTAMP) AT TIME ZONE 'UTC')
