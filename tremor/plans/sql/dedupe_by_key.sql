WITH flat AS (
    SELECT id,
           geometry.coordinates[1] AS longitude,
           geometry.coordinates[2] AS latitude,
           geometry.coordinates[3] AS elevation,
           properties.title AS title,
           properties.place AS place_description,
           CAST(properties.sig AS BIGINT) AS sig,
           CAST(properties.mag AS DOUBLE) AS mag,
           properties.magType AS magType,
           epoch_ms(properties."time") AT TIME ZONE 'UTC' AS "time",
           epoch_ms(properties.updated) AT TIME ZONE 'UTC' AS updated,
           source_file
    FROM feed_features
)
SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, "time", updated FROM flat WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
                 elevation DESC NULLS LAST, title DESC NULLS LAST, place_description DESC NULLS LAST,
                 sig DESC NULLS LAST, mag DESC NULLS LAST, magType DESC NULLS LAST, "time" DESC NULLS LAST) = 1
