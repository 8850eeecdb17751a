SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, "time", updated, country_code, sig_class, CAST(year(CAST(updated AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS updated_Year, CAST(month(CAST(updated AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS updated_MonthNo,
       strftime(CAST(updated AT TIME ZONE 'UTC' AS DATE), '%B') AS updated_Month, CAST((month(CAST(updated AT TIME ZONE 'UTC' AS DATE)) + 2) // 3 AS BIGINT) AS updated_QuarterNo,
       'Qtr ' || CAST((month(CAST(updated AT TIME ZONE 'UTC' AS DATE)) + 2) // 3 AS VARCHAR) AS updated_Quarter, CAST(day(CAST(updated AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS updated_Day
FROM gold_events
