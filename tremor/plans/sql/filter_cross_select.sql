SELECT count(id) AS total_eq, max(mag) AS strongest_eq
FROM gold_events WHERE "time" >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
