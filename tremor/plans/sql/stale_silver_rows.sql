WITH s AS (
    SELECT id, max(updated) AS stored_updated FROM silver_events WHERE id IS NOT NULL GROUP BY id
), f AS (
    SELECT DISTINCT id, epoch_ms(properties.updated) AT TIME ZONE 'UTC' AS u FROM feed_features WHERE id IS NOT NULL
)
SELECT s.id, s.stored_updated, max(f.u) AS latest_updated, count(*) FILTER (WHERE f.u > s.stored_updated) AS n_newer
FROM s JOIN f ON s.id = f.id GROUP BY s.id, s.stored_updated HAVING max(f.u) > s.stored_updated
