WITH r AS (
    SELECT id, source_file, properties.updated AS u, CAST(properties.mag AS DOUBLE) AS m FROM feed_features WHERE id IS NOT NULL
), agg AS (
    SELECT id, count(*) AS n_rows, count(DISTINCT source_file) AS n_files, count(DISTINCT u) AS n_versions,
           min(u) AS fu, max(u) AS lu FROM r GROUP BY id
), fm AS (
    SELECT r.id, max(r.m) AS first_mag FROM r JOIN agg ON r.id = agg.id AND r.u = agg.fu GROUP BY r.id
), lm AS (
    SELECT r.id, max(r.m) AS last_mag FROM r JOIN agg ON r.id = agg.id AND r.u = agg.lu GROUP BY r.id
)
SELECT agg.id, n_rows, n_files, n_versions,
       epoch_ms(fu) AT TIME ZONE 'UTC' AS first_updated, epoch_ms(lu) AT TIME ZONE 'UTC' AS last_updated,
       fm.first_mag, lm.last_mag
FROM agg LEFT JOIN fm ON agg.id = fm.id LEFT JOIN lm ON agg.id = lm.id
