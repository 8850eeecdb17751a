SELECT properties.magType AS magType, lower(trim(properties.magType)) AS normalized, count(*) AS n
FROM feed_features GROUP BY 1
