WITH d AS (
    SELECT id, "type", geometry, properties, source_file, count(*) AS copies
    FROM feed_features GROUP BY id, "type", geometry, properties, source_file
)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(sum(copies) - count(*) AS BIGINT) AS n_repeats
FROM d GROUP BY source_file HAVING sum(copies) > count(*)
