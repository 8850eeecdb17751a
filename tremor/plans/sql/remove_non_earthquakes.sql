WITH types AS (
    SELECT id, properties.type AS event_type FROM feed_features WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY properties.updated DESC NULLS LAST, properties.type DESC NULLS LAST) = 1
)
SELECT g.id, event_type, country_code, sig_class, mag, "time" FROM gold_events g JOIN types ON g.id = types.id
WHERE lower(trim(event_type, ' ' || chr(9) || chr(13) || chr(10))) NOT IN ('', 'earthquake')
