SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, "time", updated, country_code, sig_class, CAST(year(CAST("time" AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS Year, CAST(month(CAST("time" AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS MonthNo,
       strftime(CAST("time" AT TIME ZONE 'UTC' AS DATE), '%B') AS Month, CAST((month(CAST("time" AT TIME ZONE 'UTC' AS DATE)) + 2) // 3 AS BIGINT) AS QuarterNo,
       'Qtr ' || CAST((month(CAST("time" AT TIME ZONE 'UTC' AS DATE)) + 2) // 3 AS VARCHAR) AS Quarter, CAST(day(CAST("time" AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS Day
FROM gold_events
