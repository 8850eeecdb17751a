WITH RECURSIVE bounds AS (
    SELECT DATE '2020-01-01' AS seed,
           coalesce(CAST(max(CAST(epoch_ms(properties."time") AS DATE)) + INTERVAL 1 DAY AS DATE), DATE '2020-01-01') AS boundary
    FROM feed_features
),
daily AS (
    SELECT CAST(epoch_ms(properties."time") AS DATE) AS day, count(DISTINCT id) AS n
    FROM feed_features WHERE id IS NOT NULL AND properties."time" IS NOT NULL GROUP BY 1
),
runs AS (SELECT 1 AS one),
days AS (
    SELECT CAST(t.d AS DATE) AS day
    FROM runs r, bounds b, range(b.seed, b.boundary, INTERVAL 1 DAY) t(d)
), filled AS (
    SELECT d.day, coalesce(x.n, 0) AS n,
           row_number() OVER (ORDER BY d.day) AS k
    FROM days d LEFT JOIN daily x ON x.day = d.day
), walk AS (
    SELECT 0 AS k, CAST(NULL AS DATE) AS st, CAST(0 AS BIGINT) AS total, 0 AS len,
           CAST(NULL AS DATE) AS w1s, CAST(NULL AS DATE) AS w1e, CAST(NULL AS BIGINT) AS w1n,
           CAST(NULL AS DATE) AS w2s, CAST(NULL AS BIGINT) AS w2n
    FROM runs
    UNION ALL
    SELECT f.k,
           CASE WHEN f.n >= 20000 THEN NULL WHEN w.len = 0 OR w.total + f.n >= 20000 THEN f.day ELSE w.st END,
           CASE WHEN f.n >= 20000 THEN 0 WHEN w.len > 0 AND w.total + f.n >= 20000 THEN f.n ELSE w.total + f.n END,
           CASE WHEN f.n >= 20000 THEN 0 WHEN w.len > 0 AND w.total + f.n >= 20000 THEN 1 ELSE w.len + 1 END,
           CASE WHEN (w.len > 0 AND (f.n >= 20000 OR w.total + f.n >= 20000)) THEN w.st END,
           CASE WHEN (w.len > 0 AND (f.n >= 20000 OR w.total + f.n >= 20000)) THEN f.day END,
           CASE WHEN (w.len > 0 AND (f.n >= 20000 OR w.total + f.n >= 20000)) THEN w.total END,
           CASE WHEN f.n >= 20000 THEN f.day END,
           CASE WHEN f.n >= 20000 THEN f.n END
    FROM walk w JOIN filled f ON f.k = w.k + 1
), last AS (
    SELECT * FROM walk QUALIFY row_number() OVER (ORDER BY k DESC) = 1
)
SELECT w1s AS window_start, w1e AS window_end, w1n AS n, false AS over_cap FROM walk WHERE w1s IS NOT NULL
UNION ALL
SELECT w2s, CAST(w2s + 1 AS DATE), w2n, true FROM walk WHERE w2s IS NOT NULL
UNION ALL
SELECT l.st, b.boundary, l.total, false FROM last l, bounds b WHERE l.len > 0
