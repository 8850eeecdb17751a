WITH c AS (
    SELECT run_id, starttime, endtime, requested_at, reply_id,
           CASE WHEN (status = 200 AND regexp_full_match(trim(body, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')) THEN CAST(trim(body, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS n
    FROM feed_replies WHERE kind = 'count'
), probes AS (
    SELECT run_id, starttime, endtime, arg_max(n, (requested_at, reply_id)) FILTER (WHERE n IS NOT NULL) AS n_probe
    FROM c GROUP BY run_id, starttime, endtime HAVING count(n) > 0
), landed AS (
    SELECT DISTINCT id, CAST(epoch_ms(properties."time") AS DATE) AS d
    FROM feed_features WHERE id IS NOT NULL AND properties."time" IS NOT NULL
)
SELECT p.run_id, CAST(p.starttime AS DATE) AS day, p.n_probe,
       (SELECT count(DISTINCT l.id) FROM landed l
        WHERE l.d >= CAST(p.starttime AS DATE) AND l.d < CAST(p.endtime AS DATE)) AS n_landed,
       p.n_probe - (SELECT count(DISTINCT l.id) FROM landed l
        WHERE l.d >= CAST(p.starttime AS DATE) AND l.d < CAST(p.endtime AS DATE)) AS diff
FROM probes p
