SELECT country_code, CAST(year(CAST("time" AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS Year,
       CAST(month(CAST("time" AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS MonthNo,
       count(id) AS number_of_eq, count(DISTINCT id) AS distinct_ids, max(mag) AS strongest_eq
FROM gold_events WHERE "time" IS NOT NULL GROUP BY 1, 2, 3
