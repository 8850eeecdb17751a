WITH g AS (
    SELECT country_code, sig_class, count(id) AS number_of_eq, max(mag) AS strongest_eq
    FROM gold_events GROUP BY country_code, sig_class
)
SELECT CAST(row_number() OVER (ORDER BY number_of_eq DESC, strongest_eq DESC NULLS LAST,
                                     country_code ASC NULLS FIRST, sig_class ASC NULLS FIRST) AS INTEGER) AS position,
       country_code, sig_class, number_of_eq, strongest_eq
FROM g
