SELECT id, properties."time" AS time_ms, epoch_ms(properties."time") AT TIME ZONE 'UTC' AS "time",
       properties.updated AS updated_ms, epoch_ms(properties.updated) AT TIME ZONE 'UTC' AS updated
FROM feed_features
