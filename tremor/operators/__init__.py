"""DataFrame-to-DataFrame operators: flattening, versions, merges, geocoding, calendar, report measures."""
