SELECT sig_class, count(*) AS n FROM gold_events WHERE sig_class IS NOT NULL GROUP BY sig_class
