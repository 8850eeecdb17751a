WITH RECURSIVE names AS (
    SELECT DISTINCT list_filter(list_append(string_split(coalesce(properties.ids, ''), ','), id), lambda x: x IS NOT NULL AND x <> '') AS names FROM feed_features
), links AS (
    SELECT DISTINCT unnest(names) AS a, list_min(names) AS b FROM names
), both_ways AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached(id, other) AS (
    SELECT a, a FROM links UNION SELECT r.id, l.b FROM reached r JOIN both_ways l ON r.other = l.a
), events AS (
    SELECT id, min(other) AS event_id, count(*) AS n_ids FROM reached GROUP BY id
)
SELECT id, event_id, n_ids, count(g.gid) OVER (PARTITION BY event_id) AS n_gold
FROM events LEFT JOIN (SELECT DISTINCT id AS gid FROM gold_events) g ON g.gid = events.id
