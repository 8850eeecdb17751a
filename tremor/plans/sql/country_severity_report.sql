SELECT country_code, sig_class, max(mag) AS strongest_eq, count(id) AS number_of_eq
FROM gold_events WHERE "time" >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
GROUP BY country_code, sig_class
