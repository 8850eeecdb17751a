SELECT sig_class, CAST(floor(mag * 2) / 2 AS DOUBLE) AS bin, count(*) AS n
FROM gold_events WHERE mag IS NOT NULL GROUP BY 1, 2
