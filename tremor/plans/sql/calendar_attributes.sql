WITH b AS (
    SELECT min(CAST("time" AT TIME ZONE 'UTC' AS DATE)) AS lo, max(CAST("time" AT TIME ZONE 'UTC' AS DATE)) AS hi FROM gold_events
), cal AS (
    SELECT CAST(d AS DATE) AS "Date"
    FROM b, range(make_date(year(b.lo), 1, 1), make_date(year(b.hi), 12, 31) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
    WHERE b.lo IS NOT NULL
)
SELECT "Date", CAST(year("Date") AS BIGINT) AS Year, CAST(month("Date") AS BIGINT) AS MonthNo,
       strftime("Date", '%B') AS Month, CAST((month("Date") + 2) // 3 AS BIGINT) AS QuarterNo,
       'Qtr ' || CAST((month("Date") + 2) // 3 AS VARCHAR) AS Quarter, CAST(day("Date") AS BIGINT) AS Day FROM cal
