WITH run AS (
    SELECT CAST(max(endtime) AS DATE) AS as_of FROM feed_replies WHERE kind = 'query'
), win AS (
    SELECT strftime(as_of - INTERVAL 1 DAY, '%Y-%m-%d') AS s, strftime(as_of, '%Y-%m-%d') AS e, as_of FROM run
), ok AS (
    SELECT r.reply_id, r.requested_at, json_extract(r.body, '$.features[*]') AS fs
    FROM feed_replies r, win
    WHERE r.kind = 'query' AND r.status = 200 AND r.starttime = win.s AND r.endtime = win.e
      AND CASE WHEN json_valid(r.body)
               THEN json_type(r.body) = 'OBJECT' AND coalesce(json_type(r.body, '$.features') = 'ARRAY', false)
               ELSE false END
), best AS (
    SELECT fs FROM ok ORDER BY requested_at DESC, reply_id DESC LIMIT 1
), feats AS (
    SELECT unnest(fs) AS f FROM best
), flat AS (
    SELECT json_extract_string(f, '$.id') AS id,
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
    FROM feats
), latest AS (
    SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, "time", updated FROM flat WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
                 elevation DESC NULLS LAST, title DESC NULLS LAST, place_description DESC NULLS LAST,
                 sig DESC NULLS LAST, mag DESC NULLS LAST, magType DESC NULLS LAST, "time" DESC NULLS LAST) = 1
), silver_after AS (
    SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, "time", updated FROM silver_events
    UNION ALL
    SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, "time", updated FROM latest WHERE id NOT IN (SELECT id FROM silver_events WHERE id IS NOT NULL)
), recent AS (
    SELECT s.* FROM silver_after s, win
    WHERE s."time" > (CAST(win.as_of - INTERVAL 7 DAY AS TIMESTAMP) AT TIME ZONE 'UTC')
      AND s.id IS NOT NULL AND s.id NOT IN (SELECT id FROM gold_events WHERE id IS NOT NULL)
), new_rows AS (
    SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, "time", updated FROM recent
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
                 elevation DESC NULLS LAST, title DESC NULLS LAST, place_description DESC NULLS LAST,
                 sig DESC NULLS LAST, mag DESC NULLS LAST, magType DESC NULLS LAST, "time" DESC NULLS LAST) = 1
), pts AS (
    SELECT DISTINCT latitude, longitude FROM new_rows
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
), nearest AS (
    SELECT p.latitude, p.longitude, g.place_id, g.cc AS country_code,
           (p.latitude - g.lat) * (p.latitude - g.lat) + (p.longitude - g.lon) * (p.longitude - g.lon) AS dist2
    FROM pts p, (SELECT place_id, lat, lon, cc FROM places WHERE lat IS NOT NULL AND lon IS NOT NULL) g
    QUALIFY row_number() OVER (PARTITION BY p.latitude, p.longitude ORDER BY dist2, g.place_id) = 1
)
SELECT s.id, s.longitude, s.latitude, s.elevation, s.title, s.place_description, s.sig, s.mag, s.magType,
       s."time", s.updated, n.country_code,
       CASE WHEN s.sig < 100 THEN 'Low' WHEN s.sig < 500 THEN 'Moderate' ELSE 'High' END AS sig_class
FROM new_rows s LEFT JOIN nearest n ON s.latitude = n.latitude AND s.longitude = n.longitude
