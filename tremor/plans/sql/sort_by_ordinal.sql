WITH m AS (
    SELECT CAST(year(CAST("time" AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS Year, CAST(month(CAST("time" AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS MonthNo,
           count(id) AS number_of_eq
    FROM gold_events WHERE "time" IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY Year, MonthNo) AS INTEGER) AS position, Year, MonthNo,
       strftime(make_date(Year, MonthNo, 1), '%B') AS Month, number_of_eq
FROM m
