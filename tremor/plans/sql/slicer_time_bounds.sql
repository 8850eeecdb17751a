SELECT min("time") AS min_time, max("time") AS max_time FROM gold_events
