WITH f AS (
    SELECT source_file, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(*) FILTER (WHERE id IS NULL) AS n_null_id,
           min(properties."time") AS lo, max(properties."time") AS hi
    FROM feed_features GROUP BY source_file
)
SELECT l.path, l.name, coalesce(f.n_rows, 0) AS n_rows, coalesce(f.n_ids, 0) AS n_ids,
       coalesce(f.n_null_id, 0) AS n_null_id,
       epoch_ms(f.lo) AT TIME ZONE 'UTC' AS min_time, epoch_ms(f.hi) AT TIME ZONE 'UTC' AS max_time
FROM landed_files l LEFT JOIN f ON l.path = f.source_file
