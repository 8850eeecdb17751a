SELECT source_file, id,
       CASE WHEN id IS NULL OR id = '' THEN 'null_id'
            WHEN properties."time" IS NULL THEN 'null_time'
            WHEN geometry IS NULL OR geometry.coordinates IS NULL OR len(geometry.coordinates) < 2
                 OR geometry.coordinates[1] IS NULL OR geometry.coordinates[2] IS NULL THEN 'no_position'
            WHEN NOT (geometry.coordinates[2] BETWEEN -90 AND 90) OR NOT (geometry.coordinates[1] BETWEEN -180 AND 180)
                 THEN 'bad_position'
       END AS reason
FROM feed_features
WHERE (id IS NULL OR id = '') OR properties."time" IS NULL
   OR geometry IS NULL OR geometry.coordinates IS NULL OR len(geometry.coordinates) < 2
   OR geometry.coordinates[1] IS NULL OR geometry.coordinates[2] IS NULL
   OR NOT (geometry.coordinates[2] BETWEEN -90 AND 90) OR NOT (geometry.coordinates[1] BETWEEN -180 AND 180)
