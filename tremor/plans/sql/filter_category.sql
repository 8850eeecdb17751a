SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, "time", updated, country_code, sig_class FROM gold_events
