WITH props AS (
    SELECT id, properties.felt AS felt, properties.cdi AS cdi, properties.mmi AS mmi
    FROM feed_features WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY properties.updated DESC NULLS LAST,
        properties.felt DESC NULLS LAST, properties.cdi DESC NULLS LAST, properties.mmi DESC NULLS LAST) = 1
), codes AS (
    SELECT id, country_code, sig_class FROM gold_events WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST,
        country_code DESC NULLS LAST, sig_class DESC NULLS LAST) = 1
)
SELECT c.country_code, c.sig_class,
       count(*) FILTER (WHERE p.felt > 0) AS felt_events,
       CAST(coalesce(sum(p.felt), 0) AS BIGINT) AS felt_reports,
       max(p.cdi) AS max_cdi, max(p.mmi) AS max_mmi
FROM codes c JOIN props p ON c.id = p.id
GROUP BY c.country_code, c.sig_class
