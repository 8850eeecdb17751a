SELECT min(CAST("time" AT TIME ZONE 'UTC' AS DATE)) AS boundary FROM silver_events
