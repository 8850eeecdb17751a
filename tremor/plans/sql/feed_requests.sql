WITH pairs AS (SELECT DISTINCT starttime, endtime FROM feed_replies)
SELECT starttime, endtime, 'query' AS kind,
       'https://feed.example.org/fdsnws/event/1/query?format=geojson&starttime=' || starttime || '&endtime=' || endtime AS url
FROM pairs
UNION ALL
SELECT starttime, endtime, 'count' AS kind,
       'https://feed.example.org/fdsnws/event/1/count?starttime=' || starttime || '&endtime=' || endtime AS url
FROM pairs
