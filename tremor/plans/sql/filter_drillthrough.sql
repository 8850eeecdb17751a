SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, "time", updated, country_code, sig_class FROM gold_events
WHERE "time" IN (SELECT "time" FROM gold_events ORDER BY mag DESC NULLS LAST, id ASC NULLS FIRST LIMIT 20)
