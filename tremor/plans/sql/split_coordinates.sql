SELECT id, source_file, geometry.coordinates[1] AS longitude, geometry.coordinates[2] AS latitude,
       geometry.coordinates[3] AS elevation, CAST(len(geometry.coordinates) AS INTEGER) AS n_coordinates
FROM feed_features
