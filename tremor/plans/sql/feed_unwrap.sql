WITH ok AS (
    SELECT reply_id, json_extract(body, '$.features[*]') AS fs
    FROM feed_replies
    WHERE kind = 'query' AND status = 200
      AND CASE WHEN json_valid(body)
               THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.features') = 'ARRAY', false)
               ELSE false END
), f AS (
    SELECT reply_id, unnest(fs) AS f, generate_subscripts(fs, 1) - 1 AS pos FROM ok
)
SELECT reply_id, CAST(pos AS INTEGER) AS position,
       json_extract_string(f, '$.id') AS id,
       CAST(json_extract(f, '$.geometry.coordinates[0]') AS DOUBLE) AS longitude,
       CAST(json_extract(f, '$.geometry.coordinates[1]') AS DOUBLE) AS latitude,
       CAST(json_extract(f, '$.geometry.coordinates[2]') AS DOUBLE) AS elevation,
       json_extract_string(f, '$.properties.title') AS title,
       json_extract_string(f, '$.properties.place') AS place_description,
       CAST(json_extract(f, '$.properties.sig') AS BIGINT) AS sig,
       CAST(json_extract(f, '$.properties.mag') AS DOUBLE) AS mag,
       json_extract_string(f, '$.properties.magType') AS magType,
       epoch_ms(CAST(json_extract(f, '$.properties.time') AS BIGINT)) AT TIME ZONE 'UTC' AS "time",
       epoch_ms(CAST(json_extract(f, '$.properties.updated') AS BIGINT)) AT TIME ZONE 'UTC' AS updated
FROM f
