SELECT id, sig, CASE WHEN sig < 100 THEN 'Low' WHEN sig < 500 THEN 'Moderate' ELSE 'High' END AS sig_class FROM silver_events
