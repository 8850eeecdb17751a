WITH RECURSIVE bounds AS (SELECT DATE '2020-01-01' AS seed, CAST(max(endtime) AS DATE) AS boundary FROM feed_replies WHERE kind = 'count'),
c AS (
    SELECT run_id, starttime, endtime, requested_at, reply_id,
           CASE WHEN status = 200 AND regexp_full_match(trim(body, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
                THEN CAST(trim(body, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS n
    FROM feed_replies WHERE kind = 'count'
), probes AS (
    SELECT run_id, TRY_CAST(starttime AS DATE) AS day, TRY_CAST(endtime AS DATE) AS end_day,
           arg_max(n, (requested_at, reply_id)) FILTER (WHERE n IS NOT NULL) AS n
    FROM c GROUP BY run_id, starttime, endtime
), daily AS (
    SELECT run_id, day, n FROM probes WHERE n IS NOT NULL AND end_day = day + 1
),
runs AS (SELECT DISTINCT run_id FROM feed_replies WHERE kind = 'count'),
days AS (
    SELECT r.run_id, CAST(t.d AS DATE) AS day
    FROM runs r, bounds b, range(b.seed, b.boundary, INTERVAL 1 DAY) t(d)
), filled AS (
    SELECT d.run_id, d.day, coalesce(x.n, 0) AS n,
           row_number() OVER (PARTITION BY d.run_id ORDER BY d.day) AS k
    FROM days d LEFT JOIN daily x ON x.run_id = d.run_id AND x.day = d.day
), walk AS (
    SELECT run_id, 0 AS k, CAST(NULL AS DATE) AS st, CAST(0 AS BIGINT) AS total, 0 AS len,
           CAST(NULL AS DATE) AS w1s, CAST(NULL AS DATE) AS w1e, CAST(NULL AS BIGINT) AS w1n,
           CAST(NULL AS DATE) AS w2s, CAST(NULL AS BIGINT) AS w2n
    FROM runs
    UNION ALL
    SELECT w.run_id, f.k,
           CASE WHEN f.n >= 20000 THEN NULL WHEN w.len = 0 OR w.total + f.n >= 20000 THEN f.day ELSE w.st END,
           CASE WHEN f.n >= 20000 THEN 0 WHEN w.len > 0 AND w.total + f.n >= 20000 THEN f.n ELSE w.total + f.n END,
           CASE WHEN f.n >= 20000 THEN 0 WHEN w.len > 0 AND w.total + f.n >= 20000 THEN 1 ELSE w.len + 1 END,
           CASE WHEN (w.len > 0 AND (f.n >= 20000 OR w.total + f.n >= 20000)) THEN w.st END,
           CASE WHEN (w.len > 0 AND (f.n >= 20000 OR w.total + f.n >= 20000)) THEN f.day END,
           CASE WHEN (w.len > 0 AND (f.n >= 20000 OR w.total + f.n >= 20000)) THEN w.total END,
           CASE WHEN f.n >= 20000 THEN f.day END,
           CASE WHEN f.n >= 20000 THEN f.n END
    FROM walk w JOIN filled f ON f.run_id = w.run_id AND f.k = w.k + 1
), last AS (
    SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY k DESC) = 1
)
SELECT run_id, w1s AS window_start, w1e AS window_end, w1n AS n, false AS over_cap FROM walk WHERE w1s IS NOT NULL
UNION ALL
SELECT run_id, w2s, CAST(w2s + 1 AS DATE), w2n, true FROM walk WHERE w2s IS NOT NULL
UNION ALL
SELECT l.run_id, l.st, b.boundary, l.total, false FROM last l, bounds b WHERE l.len > 0
