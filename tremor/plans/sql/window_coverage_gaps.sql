WITH d AS (
    SELECT DISTINCT CAST(epoch_ms(properties."time") AS DATE) AS day FROM feed_features WHERE properties."time" IS NOT NULL
), b AS (SELECT min(day) AS lo, max(day) AS hi FROM d)
SELECT CAST(t.day AS DATE) AS day FROM b, range(b.lo + INTERVAL 1 DAY, b.hi, INTERVAL 1 DAY) t(day)
WHERE b.hi > b.lo + INTERVAL 1 DAY AND CAST(t.day AS DATE) NOT IN (SELECT day FROM d)
