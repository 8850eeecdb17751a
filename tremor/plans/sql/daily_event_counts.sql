SELECT CAST(epoch_ms(properties."time") AS DATE) AS day, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       max(CAST(properties.mag AS DOUBLE)) AS max_mag
FROM feed_features WHERE properties."time" IS NOT NULL GROUP BY 1
