SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, "time", updated FROM silver_events WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
                 elevation DESC NULLS LAST, title DESC NULLS LAST, place_description DESC NULLS LAST,
                 sig DESC NULLS LAST, mag DESC NULLS LAST, magType DESC NULLS LAST, "time" DESC NULLS LAST) = 1
