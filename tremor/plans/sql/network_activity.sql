SELECT properties.net AS net, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) / (SELECT count(*) FROM feed_features) AS share
FROM feed_features GROUP BY 1
