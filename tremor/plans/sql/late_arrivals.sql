WITH p AS (
    SELECT id, min(properties."time") AS t, min(properties.updated) AS u FROM feed_features
    WHERE id IS NOT NULL AND properties."time" IS NOT NULL AND properties.updated IS NOT NULL GROUP BY id
)
SELECT id, epoch_ms(t) AT TIME ZONE 'UTC' AS "time", epoch_ms(u) AT TIME ZONE 'UTC' AS first_updated,
       CAST(u - t AS DOUBLE) / 86400000.0 AS lag_days
FROM p WHERE CAST(u - t AS DOUBLE) / 86400000.0 > 7
