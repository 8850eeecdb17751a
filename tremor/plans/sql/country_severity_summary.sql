SELECT country_code, sig_class, max(mag) AS strongest_eq, count(id) AS number_of_eq
FROM gold_events GROUP BY country_code, sig_class
