WITH keyed AS (
    SELECT id, mag, CAST("time" AT TIME ZONE 'UTC' AS DATE) AS d FROM gold_events
), attrs AS (
    SELECT id, mag, CAST(year(d) AS BIGINT) AS Year, CAST((month(d) + 2) // 3 AS BIGINT) AS QuarterNo,
           CAST(month(d) AS BIGINT) AS MonthNo, CAST(day(d) AS BIGINT) AS Day
    FROM keyed
), r AS (
    SELECT CAST(CASE grouping(Year, QuarterNo, MonthNo, Day) WHEN 15 THEN 0 WHEN 7 THEN 1 WHEN 3 THEN 2 WHEN 1 THEN 3 ELSE 4 END AS INTEGER) AS level,
           Year, QuarterNo, MonthNo, Day, count(id) AS number_of_eq, max(mag) AS strongest_eq
    FROM attrs
    GROUP BY ROLLUP (Year, QuarterNo, MonthNo, Day)
)
SELECT * FROM r WHERE level = 0 OR Year IS NOT NULL
