SELECT sig_class,
       CAST(sum(CAST(longitude AS DECIMAL(26, 12))) AS DOUBLE) AS sum_longitude,
       CAST(sum(CAST(latitude AS DECIMAL(26, 12))) AS DOUBLE) AS sum_latitude,
       CAST(sum(CAST(elevation AS DECIMAL(26, 12))) AS DOUBLE) AS sum_elevation,
       CAST(sum(sig) AS BIGINT) AS sum_sig,
       CAST(sum(CAST(mag AS DECIMAL(26, 12))) AS DOUBLE) AS sum_mag
FROM gold_events
GROUP BY sig_class
