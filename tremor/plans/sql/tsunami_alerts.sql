WITH props AS (
    SELECT id, properties.tsunami AS tsunami, properties.alert AS alert, properties."time" AS t,
           CAST(properties.mag AS DOUBLE) AS mag
    FROM feed_features WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY properties.updated DESC NULLS LAST,
        properties.tsunami DESC NULLS LAST, properties.alert DESC NULLS LAST,
        properties."time" DESC NULLS LAST, properties.mag DESC NULLS LAST) = 1
), codes AS (
    SELECT id, country_code FROM gold_events WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST,
        country_code DESC NULLS LAST, sig_class DESC NULLS LAST) = 1
)
SELECT c.country_code, CAST(epoch_ms(p.t) AS DATE) AS day, count(*) AS n_events,
       count(*) FILTER (WHERE p.tsunami = 1) AS n_tsunami, max(p.mag) AS strongest_mag,
       coalesce(list_sort(list(DISTINCT p.alert) FILTER (WHERE p.alert IS NOT NULL)), []) AS alert_levels
FROM props p LEFT JOIN codes c ON p.id = c.id
WHERE (p.tsunami = 1 OR p.alert IS NOT NULL) AND p.t IS NOT NULL
GROUP BY c.country_code, CAST(epoch_ms(p.t) AS DATE)
