SELECT count(id) AS total_eq, max(mag) AS strongest_eq FROM gold_events
